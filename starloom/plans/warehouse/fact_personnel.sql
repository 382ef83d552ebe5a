-- The distinct combinations of keys and counts.
-- uses: assign_surrogate_keys
SELECT DISTINCT COLUMNS('_key$'), COLUMNS('number_of')
FROM assign_surrogate_keys JOIN clean_records USING (record_id)
