-- Header, record counts and standing of each upload.
-- uses: csv_records
WITH counted AS (
    SELECT file_id,
           bool_or(record_no = 0 AND is_complete
                   AND fields = (SELECT list(csv_name ORDER BY field_no) FROM field_rules)) AS ok,
           count(*) FILTER (is_good) AS good, count(*) - 1 - good AS bad
    FROM csv_records GROUP BY file_id)
SELECT file_id, file_name, coalesce(ok, false) AS header_ok, coalesce(good, 0) AS good_records,
       coalesce(bad, 0) AS bad_records,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
           AS is_latest
FROM csv_files LEFT JOIN counted USING (file_id)
