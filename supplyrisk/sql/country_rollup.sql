SELECT country, region,
       sum(round(composite_score * 100)::BIGINT)::DOUBLE / nullif(count(composite_score) * 100, 0) AS avg_risk_score,
       count(*) AS supplier_count,
       coalesce(sum(CAST(total_spend AS DECIMAL(18, 6)))::DOUBLE, 0.0) AS total_spend
FROM wide
WHERE country IS NOT NULL AND region IS NOT NULL
GROUP BY country, region
ORDER BY country ASC NULLS LAST, region ASC NULLS LAST
