, means AS (
    SELECT country,
           sum(round(composite_score * 100)::BIGINT)::DOUBLE / nullif(count(composite_score) * 100, 0) AS avg_risk_score
    FROM wide
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT country, avg_risk_score,
       CASE WHEN avg_risk_score >= 60 THEN '#E74C3C' WHEN avg_risk_score >= 40 THEN '#E67E22'
            WHEN avg_risk_score >= 25 THEN '#F1C40F' ELSE '#27AE60' END AS color
FROM means
ORDER BY avg_risk_score DESC NULLS LAST, country ASC NULLS LAST
