WITH copies AS (SELECT id, count(*) AS copies FROM supply_chain_records GROUP BY id)
SELECT id, copies FROM copies WHERE copies > 1
