, grown AS (
    SELECT * FROM records_in
    UNION ALL
-- @conformed_feed
)
SELECT s.supplier_id, s.supplier_name, s.country, s.region,
       count(*) AS total_materials_supplied,
       sum(CAST(annual_spend_usd AS DECIMAL(18, 6)))::DOUBLE AS total_annual_spend_usd,
       avg(lead_time_days) AS avg_lead_time_days,
       sum(round(on_time_delivery_pct * 1000000)::BIGINT)::DOUBLE / nullif(count(on_time_delivery_pct) * 1000000.0, 0) AS avg_on_time_delivery_pct,
       sum(round(quality_reject_pct * 1000000)::BIGINT)::DOUBLE / nullif(count(quality_reject_pct) * 1000000.0, 0) AS avg_quality_reject_pct,
       count(*) FILTER (sole_source = 1) AS sole_source_count,
       avg(geopolitical_risk_score) AS avg_geo_risk_score,
       sum(disruption_incidents)::BIGINT AS total_disruptions,
       s.composite_score, s.risk_tier, s.scored_on
FROM grown g JOIN scores s ON g.supplier_id = s.supplier_id
GROUP BY ALL
