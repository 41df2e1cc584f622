, counts AS (SELECT risk_tier, count(*) AS supplier_count FROM wide GROUP BY risk_tier),
n AS (SELECT count(*) AS total FROM wide)
SELECT risk_tier, supplier_count, supplier_count * 100 / total::DOUBLE AS share_pct,
       CASE risk_tier WHEN '🔴 CRITICAL' THEN '#E74C3C' WHEN '🟠 HIGH' THEN '#E67E22'
                      WHEN '🟡 MEDIUM' THEN '#F1C40F' WHEN '🟢 LOW' THEN '#27AE60' ELSE '#95A5A6' END AS color
FROM counts CROSS JOIN n
ORDER BY supplier_count DESC, risk_tier ASC NULLS LAST
