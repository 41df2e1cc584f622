SELECT (row_number() OVER (ORDER BY composite_score DESC NULLS LAST, supplier_id ASC NULLS LAST,
                                    supplier_name ASC NULLS LAST, country ASC NULLS LAST,
                                    region ASC NULLS LAST) - 1)::INTEGER AS position,
       supplier_name, country, composite_score, risk_tier, total_materials,
       CASE WHEN total_spend IS NOT NULL THEN '$' || format('{:,.0f}', total_spend) END AS total_spend
FROM wide
ORDER BY position
