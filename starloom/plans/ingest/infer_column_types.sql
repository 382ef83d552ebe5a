-- The narrowest type that fits each upload's columns.
-- uses: csv_records
SELECT file_id, field_no,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN count(TRY_CAST(whole AS INTEGER)) = count(value) THEN 'int'
            WHEN count(TRY_CAST(whole AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'double'
            WHEN count(*) FILTER (year(try_strptime(dashed, '%Y-%m-%d')) >= 1) = count(value)
                THEN 'date'
            ELSE 'string' END AS inferred_type,
       inferred_type IN ('int', 'bigint', 'double') AND bool_or(regexp_matches(value, '^(\+|0\d)'))
           AS loses_text
FROM (
    SELECT *, regexp_extract(value, '^[+-]?\d+$') AS whole,
           regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS dashed
    FROM (SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS value
          FROM csv_records WHERE is_good))
GROUP BY file_id, field_no
