-- Every record of every upload, the header being record 0, with its fields.
WITH files AS (
    SELECT file_id, list_filter(
        regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"?|[^"\n])*\n?'),
        lambda line: line NOT IN ('', chr(10), chr(13) || chr(10))) AS lines
    FROM csv_files
), records AS (
    SELECT file_id, generate_subscripts(lines, 1)::INTEGER - 1 AS record_no,
           regexp_replace(unnest(lines), '\r?\n$', '') AS line
    FROM files)
SELECT file_id, record_no,
       [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,"]*),', 1)] AS fields,
       regexp_full_match(line, '(?:"[^"]*"|[^"])*') AS is_complete,
       record_no > 0 AND is_complete AND len(fields) = 56 AS is_good
FROM records
