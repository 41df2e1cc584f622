SELECT supplier_id, supplier_name, country, region, norm_sole_source, norm_geo, norm_lead_time, norm_delivery,
       norm_quality, norm_audit, norm_disruptions
FROM normalized
