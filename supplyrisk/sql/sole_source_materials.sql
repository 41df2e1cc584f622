, grouped AS (
    SELECT material,
           count(DISTINCT supplier_id) AS supplier_count,
           count(*) FILTER (WHERE sole_source = 1) AS sole_source_suppliers,
           sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS spend,
           sum(lead_time_days)::DOUBLE / nullif(count(lead_time_days), 0) AS avg_lead_time,
           sum(score_h) AS s, count(score_h) AS n
    FROM scored_records
    GROUP BY material
)
SELECT material, supplier_count, sole_source_suppliers,
       spend::DOUBLE AS total_spend_usd,
       avg_lead_time,
       CASE WHEN n > 0 THEN ((2 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_risk_score,
       CASE WHEN supplier_count = 1 THEN '🔴 SINGLE SOURCE — CRITICAL'
            WHEN sole_source_suppliers > 0 THEN '🟠 PARTIAL SOLE SOURCE'
            ELSE '🟢 MULTI-SOURCED' END AS sourcing_risk_flag
FROM grouped
ORDER BY sole_source_suppliers DESC NULLS LAST, avg_risk_score DESC NULLS LAST, material ASC NULLS LAST
