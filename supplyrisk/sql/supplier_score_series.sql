SELECT supplier_name, composite_score,
       CASE risk_tier WHEN '🔴 CRITICAL' THEN '#E74C3C' WHEN '🟠 HIGH' THEN '#E67E22'
                      WHEN '🟡 MEDIUM' THEN '#F1C40F' WHEN '🟢 LOW' THEN '#27AE60' ELSE '#95A5A6' END AS color
FROM wide
ORDER BY composite_score ASC NULLS LAST, supplier_name ASC NULLS LAST, supplier_id ASC NULLS LAST,
         country ASC NULLS LAST, region ASC NULLS LAST
