, pairs AS (
    SELECT supplier_id, material, max(composite_score) AS composite_score, sum(spend)::DOUBLE AS material_spend_usd
    FROM (SELECT supplier_id, material, sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS spend
          FROM supply_chain_records WHERE material IS NOT NULL GROUP BY ALL)
    JOIN (SELECT DISTINCT supplier_id, composite_score FROM scores) USING (supplier_id)
    GROUP BY supplier_id, material
)
SELECT p.supplier_id, p.material, p.composite_score, p.material_spend_usd,
       count(o.supplier_id) AS backup_count,
       (min((o.composite_score, o.supplier_id)) FILTER (o.supplier_id IS NOT NULL))[2] AS backup_supplier_id,
       min(o.composite_score) AS backup_score
FROM pairs p LEFT JOIN pairs o
    ON o.material = p.material AND o.supplier_id <> p.supplier_id AND o.composite_score IS NOT NULL
WHERE p.composite_score >= 40
GROUP BY ALL
