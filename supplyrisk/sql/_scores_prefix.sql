-- Supplier scores from supplier_master and supply_chain_records.
-- Fractional measures are summed in millionths and whole numbers as integers,
-- so every mean is one correctly rounded division.
WITH
records_in AS (
    SELECT supplier_id, material, annual_spend_usd, lead_time_days, on_time_delivery_pct, quality_reject_pct,
           sole_source, geopolitical_risk_score, regulatory_compliance, last_audit_days_ago,
           disruption_incidents, record_date
    FROM supply_chain_records
),
dim AS (
    SELECT DISTINCT supplier_id, supplier_name, country, region FROM supplier_master
),
per AS (
    SELECT supplier_id,
           count(*) AS n_rows,
           count(*) FILTER (WHERE sole_source = 1) AS n_sole,
           sum(sole_source) AS s_sole, count(sole_source) AS c_sole,
           sum(geopolitical_risk_score) AS s_geo, count(geopolitical_risk_score) AS c_geo,
           sum(lead_time_days) AS s_lead, count(lead_time_days) AS c_lead,
           sum(round(on_time_delivery_pct * 1000000)::BIGINT) AS s_ot, count(on_time_delivery_pct) AS c_ot,
           sum(round(quality_reject_pct * 1000000)::BIGINT) AS s_qr, count(quality_reject_pct) AS c_qr,
           sum(last_audit_days_ago) AS s_audit, count(last_audit_days_ago) AS c_audit,
           sum(disruption_incidents) AS s_dis,
           sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS s_spend
    FROM records_in
    GROUP BY supplier_id
),
factors AS (
    SELECT d.supplier_id, d.supplier_name, d.country, d.region,
           s_sole::DOUBLE / nullif(c_sole, 0) AS avg_sole_source,
           s_geo::DOUBLE / nullif(c_geo, 0) AS avg_geo_risk,
           s_lead::DOUBLE / nullif(c_lead, 0) AS avg_lead_time,
           s_ot::DOUBLE / nullif(c_ot * 1000000.0, 0) AS avg_on_time,
           s_qr::DOUBLE / nullif(c_qr * 1000000.0, 0) AS avg_quality_reject,
           s_audit::DOUBLE / nullif(c_audit, 0) AS avg_audit_days,
           s_dis::BIGINT AS total_disruptions,
           n_rows AS total_materials,
           s_spend::DOUBLE AS total_spend,
           n_sole
    FROM per JOIN dim d ON per.supplier_id = d.supplier_id
),
bounds AS (
    SELECT min(avg_sole_source) AS mn1, max(avg_sole_source) AS mx1,
           min(avg_geo_risk) AS mn2, max(avg_geo_risk) AS mx2,
           min(avg_lead_time) AS mn3, max(avg_lead_time) AS mx3,
           min(avg_on_time) AS mn4, max(avg_on_time) AS mx4,
           min(avg_quality_reject) AS mn5, max(avg_quality_reject) AS mx5,
           min(avg_audit_days) AS mn6, max(avg_audit_days) AS mx6,
           min(total_disruptions) AS mn7, max(total_disruptions) AS mx7
    FROM factors
),
normalized AS (
    SELECT f.*,
           CASE WHEN mx1 = mn1 THEN 50.0 ELSE (avg_sole_source - mn1) / (mx1 - mn1) * 100 END AS norm_sole_source,
           CASE WHEN mx2 = mn2 THEN 50.0 ELSE (avg_geo_risk - mn2) / (mx2 - mn2) * 100 END AS norm_geo,
           CASE WHEN mx3 = mn3 THEN 50.0 ELSE (avg_lead_time - mn3) / (mx3 - mn3) * 100 END AS norm_lead_time,
           CASE WHEN mx4 = mn4 THEN 50.0 ELSE 100 - (avg_on_time - mn4) / (mx4 - mn4) * 100 END AS norm_delivery,
           CASE WHEN mx5 = mn5 THEN 50.0 ELSE (avg_quality_reject - mn5) / (mx5 - mn5) * 100 END AS norm_quality,
           CASE WHEN mx6 = mn6 THEN 50.0 ELSE (avg_audit_days - mn6) / (mx6 - mn6) * 100 END AS norm_audit,
           CASE WHEN mx7 = mn7 THEN 50.0
                ELSE (total_disruptions - mn7)::DOUBLE / (mx7 - mn7)::DOUBLE * 100 END AS norm_disruptions
    FROM factors f CROSS JOIN bounds
),
points AS (
    SELECT *,
           norm_sole_source * 30 / 100 AS score_sole_source,
           norm_geo * 20 / 100 AS score_geo,
           norm_lead_time * 15 / 100 AS score_lead_time,
           norm_delivery * 15 / 100 AS score_delivery,
           norm_quality * 10 / 100 AS score_quality,
           norm_audit * 5 / 100 AS score_audit,
           norm_disruptions * 5 / 100 AS score_disruptions
    FROM normalized
),
composite AS (
    SELECT *,
           round_even((score_sole_source + score_geo + score_lead_time + score_delivery
                       + score_quality + score_audit + score_disruptions) * 100, 0) / 100 AS composite_score
    FROM points
),
wide AS (
    SELECT *,
           CASE WHEN composite_score IS NULL THEN '🟢 LOW'
                WHEN composite_score >= 60 THEN '🔴 CRITICAL'
                WHEN composite_score >= 40 THEN '🟠 HIGH'
                WHEN composite_score >= 25 THEN '🟡 MEDIUM'
                ELSE '🟢 LOW' END AS risk_tier,
           DATE '2025-01-01' AS scored_on
    FROM composite
),
scores AS (
    SELECT supplier_id, supplier_name, country, region, composite_score, risk_tier, scored_on FROM wide
),
scored_records AS (
    SELECT r.* EXCLUDE (supplier_name, country, region), s.supplier_name, s.country, s.region,
           s.composite_score, s.risk_tier,
           round(s.composite_score * 100)::BIGINT AS score_h
    FROM supply_chain_records r JOIN scores s ON r.supplier_id = s.supplier_id
),
total AS (
    SELECT sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS t FROM supply_chain_records
)
