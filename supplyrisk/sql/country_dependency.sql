, grouped AS (
    SELECT country, region,
           count(DISTINCT supplier_id) AS supplier_count,
           count(DISTINCT material) AS unique_materials,
           sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS spend,
           sum(score_h) AS s, count(score_h) AS n
    FROM scored_records
    GROUP BY country, region
)
SELECT country, region, supplier_count, unique_materials,
       spend::DOUBLE AS total_spend_usd,
       CASE WHEN n > 0 THEN ((2 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_risk_score,
       round(spend::DOUBLE * 100 / nullif(t::DOUBLE, 0), 2) AS spend_concentration_pct,
       CASE WHEN s >= 6000 * n THEN 'CRITICAL DEPENDENCY'
            WHEN s >= 4000 * n THEN 'HIGH DEPENDENCY'
            WHEN s >= 2500 * n THEN 'MODERATE DEPENDENCY'
            ELSE 'LOW DEPENDENCY' END AS dependency_alert
FROM grouped CROSS JOIN total
ORDER BY avg_risk_score DESC NULLS LAST, country ASC NULLS LAST, region ASC NULLS LAST
