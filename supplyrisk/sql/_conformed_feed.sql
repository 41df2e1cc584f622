SELECT supplier_id, material,
       CASE WHEN isnan(annual_spend_usd) THEN NULL ELSE annual_spend_usd END AS annual_spend_usd,
       lead_time_days::INTEGER AS lead_time_days,
       CASE WHEN isnan(on_time_delivery_pct) THEN NULL ELSE on_time_delivery_pct END AS on_time_delivery_pct,
       CASE WHEN isnan(quality_reject_pct) THEN NULL ELSE quality_reject_pct END AS quality_reject_pct,
       sole_source::INTEGER AS sole_source,
       geopolitical_risk_score::INTEGER AS geopolitical_risk_score,
       regulatory_compliance,
       last_audit_days_ago::INTEGER AS last_audit_days_ago,
       0 AS disruption_incidents,
       CASE WHEN regexp_full_match(record_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(record_date, '%Y-%m-%d')::DATE END AS record_date
FROM record_feed
