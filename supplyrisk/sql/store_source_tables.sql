WITH counts AS (
    SELECT 'supplier_master' AS table_name, count(*) AS row_count FROM supplier_master
    UNION ALL
    SELECT 'supply_chain_records', count(*) FROM supply_chain_records
)
SELECT * FROM counts
