SELECT material,
       sum(score_h)::DOUBLE / nullif(count(score_h) * 100, 0) AS avg_risk_score,
       count(DISTINCT supplier_name) AS supplier_count,
       coalesce(sum(CAST(annual_spend_usd AS DECIMAL(18, 6)))::DOUBLE, 0.0) AS total_spend
FROM scored_records
WHERE material IS NOT NULL
GROUP BY material
ORDER BY avg_risk_score DESC NULLS LAST, material ASC NULLS LAST
