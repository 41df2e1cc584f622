WITH versions AS (
    SELECT supplier_id, supplier_name, country, region, count(*) AS n
    FROM supplier_master
    GROUP BY supplier_id, supplier_name, country, region
)
SELECT supplier_id, sum(n)::BIGINT AS row_count, count(*) AS version_count
FROM versions
GROUP BY supplier_id
HAVING sum(n) > 1
