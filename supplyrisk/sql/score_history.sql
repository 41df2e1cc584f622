WITH month_ends AS (
    SELECT last_day(make_date(2025, m::INTEGER, 1)) AS snapshot FROM range(1, 13) t(m)
),
snapshot_records AS (
    SELECT snapshot, r.* FROM supply_chain_records r JOIN month_ends ON r.record_date <= snapshot
),
-- @scores_by_snapshot
SELECT snapshot AS scored_on, supplier_id, supplier_name, country, region, composite_score, risk_tier
FROM snapshot_scores
