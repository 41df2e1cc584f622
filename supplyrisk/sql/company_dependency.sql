, links AS (
    SELECT DISTINCT a.supplier_id AS a, b.supplier_id AS b
    FROM supplier_master a JOIN supplier_master b
        ON lower(trim(a.supplier_name, ' ')) = lower(trim(b.supplier_name, ' ')) AND lower(trim(a.country, ' ')) = lower(trim(b.country, ' '))
),
companies AS (
    SELECT supplier_id, min(reached) AS company_id
    FROM (
        WITH RECURSIVE reach AS (
            SELECT DISTINCT supplier_id, supplier_id AS reached FROM supplier_master
            UNION
            SELECT r.supplier_id, l.b FROM reach r JOIN links l ON l.a = r.reached
        )
        SELECT * FROM reach
    )
    GROUP BY supplier_id
),
supplied AS (
    SELECT company_id, material, count(DISTINCT supplier_id) AS ids, sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS spend
    FROM supply_chain_records JOIN companies USING (supplier_id)
    GROUP BY ALL
),
sole AS (
    SELECT material, min(company_id) AS company_id, min(ids) AS ids FROM supplied
    WHERE material IS NOT NULL GROUP BY material HAVING count(*) = 1
)
SELECT company_id, count(DISTINCT supplier_id) AS supplier_count,
       (SELECT sum(spend)::DOUBLE FROM supplied s WHERE s.company_id = c.company_id) AS total_spend_usd,
       max(composite_score) AS highest_score,
       (SELECT count(material) FROM supplied s WHERE s.company_id = c.company_id) AS material_count,
       (SELECT count(*) FROM sole s WHERE s.company_id = c.company_id) AS sole_materials,
       (SELECT count(*) FROM sole s WHERE s.company_id = c.company_id AND ids > 1) AS hidden_sole_materials
FROM companies c LEFT JOIN scores USING (supplier_id)
GROUP BY company_id
