WITH known AS (SELECT DISTINCT supplier_id FROM supplier_master)
SELECT 'supplier_master' AS table_name, 'primary_key' AS rule, 'supplier_id' AS column_name,
       (count(*) - count(DISTINCT supplier_id))::BIGINT AS violations
FROM supplier_master
UNION ALL SELECT 'supplier_master', 'not_null', 'supplier_id', count_if(supplier_id IS NULL) FROM supplier_master
UNION ALL SELECT 'supplier_master', 'not_null', 'supplier_name', count_if(supplier_name IS NULL) FROM supplier_master
UNION ALL SELECT 'supplier_master', 'not_null', 'country', count_if(country IS NULL) FROM supplier_master
UNION ALL SELECT 'supplier_master', 'not_null', 'region', count_if(region IS NULL) FROM supplier_master
UNION ALL SELECT 'supply_chain_records', 'not_null', 'material', count_if(material IS NULL) FROM supply_chain_records
UNION ALL
SELECT 'supply_chain_records', 'foreign_key', 'supplier_id', count(*)
FROM supply_chain_records r
WHERE r.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.supplier_id = r.supplier_id)
