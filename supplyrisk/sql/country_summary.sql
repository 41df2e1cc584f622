, means AS (
    SELECT country,
           sum(round(composite_score * 100)::BIGINT)::DOUBLE / nullif(count(composite_score) * 100, 0) AS avg_risk_score
    FROM wide
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT country, avg_risk_score,
       CASE WHEN avg_risk_score IS NOT NULL THEN format('{:.1f}', avg_risk_score) END AS score_label,
       repeat('█', floor(avg_risk_score / 5)::INTEGER) AS bar,
       CASE WHEN avg_risk_score >= 60 THEN 'red' WHEN avg_risk_score >= 40 THEN 'yellow' ELSE 'green' END AS band
FROM means
ORDER BY avg_risk_score DESC NULLS LAST, country ASC NULLS LAST
