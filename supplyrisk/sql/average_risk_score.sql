SELECT sum(round(composite_score * 100)::BIGINT)::DOUBLE / nullif(count(composite_score) * 100, 0) AS avg_risk_score
FROM scores
