-- Completeness, variety and length of each raw field per crawl.
-- uses: raw_values
SELECT round_no, field_name, count(*) AS records, count(*) - count(raw_value) AS null_count,
       count(*) FILTER (raw_value IN ('', '[]')) AS blank_count,
       count(DISTINCT raw_value) AS distinct_values, max(length(raw_value))::INTEGER AS max_length,
       first(raw_value ORDER BY uses DESC, raw_value) AS top_value, max(uses) AS top_count
FROM (SELECT *, count(raw_value) OVER (PARTITION BY round_no, field_name, raw_value) AS uses
      FROM raw_values)
GROUP BY ALL
