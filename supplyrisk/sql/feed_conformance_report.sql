WITH parsed AS (
    SELECT record_date,
           CASE WHEN regexp_full_match(record_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(record_date, '%Y-%m-%d') END AS parsed_date,
           annual_spend_usd, on_time_delivery_pct, quality_reject_pct
    FROM record_feed
)
SELECT 'record_date' AS column_name, 'unparsed' AS issue,
       count_if(record_date IS NOT NULL AND parsed_date IS NULL) AS row_count FROM parsed
UNION ALL SELECT 'annual_spend_usd', 'nan', count_if(isnan(annual_spend_usd)) FROM parsed
UNION ALL SELECT 'on_time_delivery_pct', 'nan', count_if(isnan(on_time_delivery_pct)) FROM parsed
UNION ALL SELECT 'quality_reject_pct', 'nan', count_if(isnan(quality_reject_pct)) FROM parsed
UNION ALL SELECT 'disruption_incidents', 'defaulted', count(*) FROM parsed
