-- Supplier scores per snapshot, from snapshot_records (snapshot and the record columns).
snapshot_factors AS (
    SELECT snapshot, d.supplier_id, d.supplier_name, d.country, d.region, f.* EXCLUDE (snapshot, supplier_id)
    FROM (
        SELECT snapshot, supplier_id,
               sum(sole_source)::DOUBLE / nullif(count(sole_source), 0) AS f1,
               sum(geopolitical_risk_score)::DOUBLE / nullif(count(geopolitical_risk_score), 0) AS f2,
               sum(lead_time_days)::DOUBLE / nullif(count(lead_time_days), 0) AS f3,
               sum(round(on_time_delivery_pct * 1000000)::BIGINT)::DOUBLE
                   / nullif(count(on_time_delivery_pct) * 1000000.0, 0) AS f4,
               sum(round(quality_reject_pct * 1000000)::BIGINT)::DOUBLE
                   / nullif(count(quality_reject_pct) * 1000000.0, 0) AS f5,
               sum(last_audit_days_ago)::DOUBLE / nullif(count(last_audit_days_ago), 0) AS f6,
               sum(disruption_incidents)::DOUBLE AS f7
        FROM snapshot_records
        GROUP BY snapshot, supplier_id
    ) f JOIN (SELECT DISTINCT supplier_id, supplier_name, country, region FROM supplier_master) d
        ON f.supplier_id = d.supplier_id
),
snapshot_bounds AS (
    SELECT snapshot, min(COLUMNS('f\d')) AS 'mn_\0', max(COLUMNS('f\d')) AS 'mx_\0'
    FROM snapshot_factors GROUP BY snapshot
),
snapshot_scores AS (
    SELECT snapshot, supplier_id, supplier_name, country, region,
           round_even((
               CASE WHEN mx_f1 = mn_f1 THEN 50.0 ELSE (f1 - mn_f1) / (mx_f1 - mn_f1) * 100 END * 30 / 100
             + CASE WHEN mx_f2 = mn_f2 THEN 50.0 ELSE (f2 - mn_f2) / (mx_f2 - mn_f2) * 100 END * 20 / 100
             + CASE WHEN mx_f3 = mn_f3 THEN 50.0 ELSE (f3 - mn_f3) / (mx_f3 - mn_f3) * 100 END * 15 / 100
             + CASE WHEN mx_f4 = mn_f4 THEN 50.0 ELSE 100 - (f4 - mn_f4) / (mx_f4 - mn_f4) * 100 END * 15 / 100
             + CASE WHEN mx_f5 = mn_f5 THEN 50.0 ELSE (f5 - mn_f5) / (mx_f5 - mn_f5) * 100 END * 10 / 100
             + CASE WHEN mx_f6 = mn_f6 THEN 50.0 ELSE (f6 - mn_f6) / (mx_f6 - mn_f6) * 100 END * 5 / 100
             + CASE WHEN mx_f7 = mn_f7 THEN 50.0 ELSE (f7 - mn_f7) / (mx_f7 - mn_f7) * 100 END * 5 / 100
           ) * 100, 0) / 100 AS composite_score,
           CASE WHEN composite_score >= 60 THEN '🔴 CRITICAL'
                WHEN composite_score >= 40 THEN '🟠 HIGH'
                WHEN composite_score >= 25 THEN '🟡 MEDIUM'
                ELSE '🟢 LOW' END AS risk_tier
    FROM snapshot_factors JOIN snapshot_bounds USING (snapshot)
)
