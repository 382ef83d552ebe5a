-- The days, by rank.
-- uses: parse_lists
SELECT row_number() OVER (ORDER BY item_text NULLS FIRST)::INTEGER AS do_key, item_text AS day
FROM parse_lists WHERE field_name = 'days_of_operation' GROUP BY item_text ORDER BY do_key
