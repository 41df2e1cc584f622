WITH known AS (SELECT DISTINCT supplier_id FROM supplier_master),
judged AS (
    SELECT r.id, r.supplier_id, r.material,
           (r.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.supplier_id = r.supplier_id)) AS unknown
    FROM supply_chain_records r
)
SELECT id, supplier_id, material,
       list_filter([CASE WHEN unknown THEN 'unknown_supplier' END,
                    CASE WHEN material IS NULL THEN 'null_material' END], lambda x: x IS NOT NULL) AS reasons
FROM judged
WHERE unknown OR material IS NULL
