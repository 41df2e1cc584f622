SELECT supplier_id, supplier_name, country, region, score_sole_source, score_geo, score_lead_time, score_delivery,
       score_quality, score_audit, score_disruptions
FROM points
