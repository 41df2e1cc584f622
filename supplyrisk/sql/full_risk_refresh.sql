SELECT * FROM scores
ORDER BY composite_score DESC NULLS LAST, supplier_id ASC NULLS LAST, supplier_name ASC NULLS LAST,
         country ASC NULLS LAST, region ASC NULLS LAST
