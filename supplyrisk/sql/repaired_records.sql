WITH once AS (SELECT * FROM supply_chain_records QUALIFY row_number() OVER (PARTITION BY id) = 1),
known AS (
    SELECT lower(trim(supplier_id)) AS fold, min(supplier_id) AS only_id FROM supplier_master
    GROUP BY fold HAVING count(DISTINCT supplier_id) = 1
),
spelled AS (
    SELECT lower(trim(material)) AS fold, trim(material) AS spelling FROM once WHERE material IS NOT NULL
    GROUP BY fold, spelling QUALIFY row_number() OVER (PARTITION BY fold ORDER BY count(*) DESC, spelling) = 1
)
SELECT id,
       CASE WHEN r.supplier_id IN (SELECT supplier_id FROM supplier_master) THEN r.supplier_id
            ELSE coalesce(only_id, r.supplier_id) END AS supplier_id,
       spelling AS material, annual_spend_usd, lead_time_days, on_time_delivery_pct, quality_reject_pct, sole_source,
       geopolitical_risk_score,
       CASE lower(trim(regulatory_compliance)) WHEN 'fda' THEN 'FDA' WHEN 'ema' THEN 'EMA' WHEN 'both' THEN 'Both'
            WHEN 'none' THEN 'None' ELSE regulatory_compliance END AS regulatory_compliance,
       last_audit_days_ago, disruption_incidents, record_date
FROM once r
LEFT JOIN known k ON lower(trim(r.supplier_id)) = k.fold
LEFT JOIN spelled s ON lower(trim(r.material)) = s.fold
