WITH feed AS (
-- @conformed_feed
),
stored AS (SELECT * EXCLUDE (id, supplier_name, country, region) FROM supply_chain_records),
snapshot_records AS (
    SELECT 'previous' AS snapshot, * FROM stored
    UNION ALL BY NAME SELECT 'current' AS snapshot, * FROM stored
    UNION ALL BY NAME SELECT 'current' AS snapshot, * FROM feed
    WHERE material IS NOT NULL AND supplier_id IN (SELECT supplier_id FROM supplier_master)
),
-- @scores_by_snapshot
SELECT supplier_id, supplier_name, country, region,
       max(composite_score) FILTER (snapshot = 'previous') AS previous_score,
       max(composite_score) FILTER (snapshot = 'current') AS current_score,
       max(risk_tier) FILTER (snapshot = 'previous') AS previous_tier,
       max(risk_tier) FILTER (snapshot = 'current') AS current_tier
FROM snapshot_scores
GROUP BY supplier_id, supplier_name, country, region
HAVING current_tier IS NOT NULL AND current_tier IS DISTINCT FROM previous_tier
