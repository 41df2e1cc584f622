SELECT supplier_name, country, region, material, annual_spend_usd, lead_time_days, on_time_delivery_pct,
       quality_reject_pct, sole_source, geopolitical_risk_score, regulatory_compliance, last_audit_days_ago,
       disruption_incidents, composite_score, risk_tier
FROM scored_records
