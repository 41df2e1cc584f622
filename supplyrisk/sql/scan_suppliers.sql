SELECT supplier_id, supplier_name, country, region FROM supplier_master
