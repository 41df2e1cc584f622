WITH used AS (SELECT DISTINCT supplier_id FROM supply_chain_records WHERE supplier_id IS NOT NULL)
SELECT supplier_id, count(*) AS master_rows
FROM supplier_master m
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.supplier_id = m.supplier_id)
GROUP BY supplier_id
