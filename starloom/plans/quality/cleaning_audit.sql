-- What each rule changed, told from the raw and the cleaned value.
-- uses: raw_values, clean_records
WITH clean_values AS (
    FROM (SELECT record_id, COLUMNS(* EXCLUDE (record_id, round_no, scraped_at))::VARCHAR
          FROM clean_records)
    UNPIVOT INCLUDE NULLS (clean_value FOR field_name IN (COLUMNS(* EXCLUDE record_id))))
SELECT round_no, field_name,
       CASE WHEN raw_value = '' THEN 'empty_text'
            WHEN field_name = 'phone_number' THEN 'phone_format'
            WHEN field_name IN ('state_unique_id', 'postal_address')
                 AND raw_value IN ('LAGOS', '+23401') THEN 'sentinel'
            WHEN raw_value = '[]' THEN 'empty_list'
            ELSE 'unreadable' END AS rule_name,
       count(*) AS hits, count(DISTINCT raw_value) AS distinct_values,
       min(raw_value) AS example_value
FROM raw_values JOIN clean_values USING (record_id, field_name)
WHERE raw_value IS NOT NULL
  AND (clean_value IS NULL OR field_name = 'phone_number' AND clean_value <> raw_value)
GROUP BY ALL
