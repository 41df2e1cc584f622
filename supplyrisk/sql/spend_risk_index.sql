, grouped AS (
    SELECT supplier_name, country, composite_score, risk_tier,
           sum(CAST(annual_spend_usd AS DECIMAL(18, 6))) AS spend
    FROM scored_records
    GROUP BY supplier_name, country, composite_score, risk_tier
)
SELECT supplier_name, country, spend::DOUBLE AS total_spend_usd, composite_score, risk_tier,
       round(spend::DOUBLE * 100 / nullif(t::DOUBLE, 0), 2) AS spend_share_pct,
       round((spend::DOUBLE / 1e6) * (composite_score / 100.0), 4) AS spend_risk_index,
       CASE WHEN composite_score >= 40 AND spend > 5000000 THEN '⚠️  HIGH-SPEND HIGH-RISK — STRATEGIC PRIORITY'
            WHEN composite_score >= 40 THEN '🟠 HIGH RISK — MODERATE SPEND'
            WHEN spend > 5000000 THEN '💰 HIGH SPEND — MONITOR RISK'
            ELSE '✅ ACCEPTABLE' END AS strategic_flag
FROM grouped CROSS JOIN total
ORDER BY spend_risk_index DESC NULLS LAST, supplier_name ASC NULLS LAST, country ASC NULLS LAST,
         composite_score DESC NULLS LAST
