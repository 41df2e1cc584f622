, ranges AS (
    SELECT DISTINCT supplier_id, lower(trim(material, ' ')) AS material
    FROM supply_chain_records
    WHERE material IS NOT NULL AND supplier_id IN (SELECT supplier_id FROM scores)
),
sizes AS (SELECT supplier_id, count(*) AS size FROM ranges GROUP BY ALL),
single AS (SELECT material, min(supplier_id) AS current_supplier_id FROM ranges GROUP BY ALL HAVING count(*) = 1),
common AS (
    SELECT a.supplier_id, b.supplier_id AS candidate_supplier_id, count(*) AS shared_materials
    FROM ranges a JOIN ranges b ON a.material = b.material AND a.supplier_id <> b.supplier_id
    WHERE a.supplier_id IN (SELECT current_supplier_id FROM single)
    GROUP BY ALL
),
compared AS (
    SELECT c.*, shared_materials / (a.size + b.size - shared_materials) AS similarity, s.composite_score AS candidate_score
    FROM common c
    JOIN sizes a ON a.supplier_id = c.supplier_id
    JOIN sizes b ON b.supplier_id = c.candidate_supplier_id
    JOIN (SELECT DISTINCT supplier_id, composite_score FROM scores) s ON s.supplier_id = c.candidate_supplier_id
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY supplier_id ORDER BY similarity DESC, candidate_score NULLS LAST, candidate_supplier_id
    )::INT AS candidate_rank
    FROM compared
)
SELECT material, current_supplier_id, candidate_rank, candidate_supplier_id, shared_materials, similarity, candidate_score
FROM single JOIN ranked ON supplier_id = current_supplier_id
WHERE candidate_rank <= 3
