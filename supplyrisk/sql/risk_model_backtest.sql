WITH snapshot_records AS (
    SELECT DATE '2025-06-30' AS snapshot, r.* FROM supply_chain_records r WHERE record_date <= DATE '2025-06-30'
),
-- @scores_by_snapshot
, scored AS (
    SELECT DISTINCT supplier_id, composite_score, risk_tier FROM snapshot_scores WHERE composite_score IS NOT NULL
),
later AS (
    SELECT supplier_id, measure, sum(round(amount * 1000000)::BIGINT)::DOUBLE / (count(amount) * 1000000.0) AS outcome
    FROM (
        SELECT supplier_id, unnest(['disruption_incidents', 'lead_time_days', 'on_time_delivery_pct', 'quality_reject_pct']) AS measure,
               unnest([disruption_incidents, lead_time_days, on_time_delivery_pct, quality_reject_pct]::DOUBLE[]) AS amount
        FROM supply_chain_records WHERE record_date > DATE '2025-06-30'
    )
    WHERE amount IS NOT NULL AND NOT isnan(amount)
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY outcome)
                  + (count(*) OVER (PARTITION BY measure, outcome) - 1) / 2.0 AS outcome_rank,
              rank() OVER (PARTITION BY measure ORDER BY composite_score)
                  + (count(*) OVER (PARTITION BY measure, composite_score) - 1) / 2.0 AS score_rank
    FROM later JOIN scored USING (supplier_id)
)
SELECT m.measure, count(supplier_id) AS supplier_count,
       CASE WHEN min(outcome) < max(outcome) AND min(composite_score) < max(composite_score)
            THEN corr(outcome_rank, score_rank) END AS rank_correlation,
       avg(outcome) FILTER (composite_score >= 60) AS critical_mean,
       avg(outcome) FILTER (composite_score >= 40 AND composite_score < 60) AS high_mean,
       avg(outcome) FILTER (composite_score >= 25 AND composite_score < 40) AS medium_mean,
       avg(outcome) FILTER (composite_score < 25) AS low_mean
FROM (SELECT unnest(['disruption_incidents', 'lead_time_days', 'on_time_delivery_pct', 'quality_reject_pct']) AS measure) m
LEFT JOIN ranked USING (measure)
GROUP BY m.measure
