SELECT supplier_id, supplier_name, country, region,
       list_filter([
           CASE WHEN score_sole_source IS NULL THEN 'score_sole_source' END,
           CASE WHEN score_geo IS NULL THEN 'score_geo' END,
           CASE WHEN score_lead_time IS NULL THEN 'score_lead_time' END,
           CASE WHEN score_delivery IS NULL THEN 'score_delivery' END,
           CASE WHEN score_quality IS NULL THEN 'score_quality' END,
           CASE WHEN score_audit IS NULL THEN 'score_audit' END,
           CASE WHEN score_disruptions IS NULL THEN 'score_disruptions' END
       ], lambda x: x IS NOT NULL) AS missing_factors,
       risk_tier
FROM wide
WHERE composite_score IS NULL
