SELECT supplier_id, total_spend / 1000000 AS spend_musd, composite_score,
       CASE risk_tier WHEN '🔴 CRITICAL' THEN '#E74C3C' WHEN '🟠 HIGH' THEN '#E67E22'
                      WHEN '🟡 MEDIUM' THEN '#F1C40F' WHEN '🟢 LOW' THEN '#27AE60' ELSE '#95A5A6' END AS color
FROM wide
