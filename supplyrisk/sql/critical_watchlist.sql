SELECT supplier_id, supplier_name, country, composite_score, risk_tier,
       sum(CAST(annual_spend_usd AS DECIMAL(18, 6)))::DOUBLE AS total_annual_spend,
       sum(disruption_incidents)::BIGINT AS total_disruptions,
       sum(round(on_time_delivery_pct * 1000000)::BIGINT)::DOUBLE
           / nullif(count(on_time_delivery_pct) * 1000000.0, 0) AS avg_on_time,
       sum(round(quality_reject_pct * 1000000)::BIGINT)::DOUBLE
           / nullif(count(quality_reject_pct) * 1000000.0, 0) AS avg_reject_pct,
       regulatory_compliance
FROM scored_records
WHERE composite_score >= 60
GROUP BY supplier_id, supplier_name, country, composite_score, risk_tier, regulatory_compliance
ORDER BY composite_score DESC NULLS LAST, supplier_id ASC NULLS LAST, regulatory_compliance ASC NULLS LAST,
         supplier_name ASC NULLS LAST, country ASC NULLS LAST
