SELECT supplier_name, country, regulatory_compliance, last_audit_days_ago,
       count(*) AS materials_supplied,
       sum(CAST(annual_spend_usd AS DECIMAL(18, 6)))::DOUBLE AS at_risk_spend_usd,
       composite_score, risk_tier,
       CASE WHEN regulatory_compliance = 'None' THEN '🔴 NON-COMPLIANT — IMMEDIATE REVIEW'
            WHEN last_audit_days_ago > 365 THEN '🟠 AUDIT OVERDUE (>1 year)'
            WHEN last_audit_days_ago > 180 THEN '🟡 AUDIT DUE SOON (>6 months)'
            ELSE '🟢 COMPLIANT' END AS compliance_flag
FROM scored_records
GROUP BY supplier_name, country, regulatory_compliance, last_audit_days_ago, composite_score, risk_tier
ORDER BY last_audit_days_ago DESC NULLS LAST, composite_score DESC NULLS LAST, supplier_name ASC NULLS LAST,
         country ASC NULLS LAST, regulatory_compliance ASC NULLS LAST
