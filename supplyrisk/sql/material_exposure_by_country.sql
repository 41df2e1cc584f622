, spread AS (
    SELECT material, country, count(DISTINCT supplier_id) AS supplier_count,
           sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS spend
    FROM scored_records GROUP BY material, country
)
SELECT material, country, supplier_count, spend::DOUBLE AS total_spend_usd,
       round(spend::DOUBLE * 100 / nullif(sum(spend) OVER same::DOUBLE, 0), 2) AS spend_share_pct,
       count(*) OVER same AS country_count,
       count(*) OVER same = 1 AND country IS NOT NULL AS single_country
FROM spread
WINDOW same AS (PARTITION BY material)
