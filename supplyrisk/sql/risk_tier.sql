SELECT supplier_id, supplier_name, country, region, composite_score, risk_tier FROM wide
