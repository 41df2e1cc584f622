SELECT supplier_id, supplier_name, country, region,
       total_materials AS total_materials_supplied,
       total_spend AS total_annual_spend_usd,
       avg_lead_time AS avg_lead_time_days,
       avg_on_time AS avg_on_time_delivery_pct,
       avg_quality_reject AS avg_quality_reject_pct,
       n_sole AS sole_source_count,
       avg_geo_risk AS avg_geo_risk_score,
       total_disruptions,
       composite_score, risk_tier, scored_on
FROM wide
ORDER BY composite_score DESC NULLS LAST, supplier_id ASC NULLS LAST, supplier_name ASC NULLS LAST,
         country ASC NULLS LAST, region ASC NULLS LAST
