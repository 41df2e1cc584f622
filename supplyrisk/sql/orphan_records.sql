WITH known AS (SELECT DISTINCT supplier_id FROM supplier_master)
SELECT supplier_id, count(*) AS record_count,
       sum(CAST(annual_spend_usd AS DECIMAL(18, 6)))::DOUBLE AS total_spend
FROM supply_chain_records r
WHERE r.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.supplier_id = r.supplier_id)
GROUP BY supplier_id
