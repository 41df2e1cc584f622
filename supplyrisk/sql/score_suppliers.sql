SELECT supplier_id, supplier_name, country, region, avg_sole_source, avg_geo_risk, avg_lead_time, avg_on_time,
       avg_quality_reject, avg_audit_days, total_disruptions, total_materials, total_spend,
       score_sole_source, score_geo, score_lead_time, score_delivery, score_quality, score_audit,
       score_disruptions, composite_score, risk_tier, scored_on
FROM wide
