WITH conformed AS (
-- @conformed_feed
),
arrivals AS (
    SELECT c.*, f.ingested_at
    FROM (SELECT *, row_number() OVER () AS n FROM conformed) c
    POSITIONAL JOIN (SELECT ingested_at FROM record_feed) f
),
merged AS (
    SELECT * EXCLUDE (id), false AS fed, id, NULL::TIMESTAMP AS ingested_at
    FROM (SELECT id, supplier_id, material, annual_spend_usd, lead_time_days, on_time_delivery_pct, quality_reject_pct, sole_source,
                 geopolitical_risk_score, regulatory_compliance, last_audit_days_ago, disruption_incidents, record_date
          FROM supply_chain_records)
    UNION ALL
    SELECT * EXCLUDE (n, ingested_at), true, NULL, ingested_at FROM arrivals
),
latest AS (
    SELECT * FROM merged
    WHERE material IS NOT NULL AND supplier_id IN (SELECT supplier_id FROM supplier_master)
    QUALIFY row_number() OVER (
        PARTITION BY supplier_id, material
        ORDER BY record_date DESC NULLS LAST, fed DESC, id DESC NULLS LAST, ingested_at DESC NULLS LAST, annual_spend_usd DESC NULLS LAST,
                 lead_time_days DESC NULLS LAST, on_time_delivery_pct DESC NULLS LAST, quality_reject_pct DESC NULLS LAST,
                 sole_source DESC NULLS LAST, geopolitical_risk_score DESC NULLS LAST, regulatory_compliance DESC NULLS LAST,
                 last_audit_days_ago DESC NULLS LAST, disruption_incidents DESC NULLS LAST
    ) = 1
),
snapshot_records AS (SELECT 1 AS snapshot, * FROM latest),
-- @scores_by_snapshot
SELECT l.* EXCLUDE (fed, id, ingested_at), s.composite_score, s.risk_tier
FROM latest l JOIN (SELECT DISTINCT supplier_id, composite_score, risk_tier FROM snapshot_scores) s USING (supplier_id)
