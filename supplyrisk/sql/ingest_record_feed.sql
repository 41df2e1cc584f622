WITH conformed AS (
-- @conformed_feed
)
SELECT supplier_id, material, annual_spend_usd, lead_time_days, on_time_delivery_pct, quality_reject_pct,
       sole_source, geopolitical_risk_score, regulatory_compliance, last_audit_days_ago,
       disruption_incidents, record_date
FROM supply_chain_records
UNION ALL
SELECT * FROM conformed
