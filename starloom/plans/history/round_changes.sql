-- The facilities that differ from the crawl before, compared field by field.
-- uses: clean_records, crawl_steps
WITH snapshots AS (
    SELECT round_no, facility_code,
           [UNPACK(COLUMNS(* EXCLUDE (record_id, round_no, scraped_at))::VARCHAR)] AS cells,
           [UNPACK(alias(COLUMNS(* EXCLUDE (record_id, round_no, scraped_at))))] AS names
    FROM clean_records WHERE facility_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY round_no, facility_code
                               ORDER BY scraped_at DESC, record_id DESC) = 1)
SELECT later AS round_no, facility_code,
       CASE WHEN a.cells IS NULL THEN 'added' WHEN b.cells IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(
           list_filter(a.names, lambda name, i: a.cells[i] IS DISTINCT FROM b.cells[i]), ',')
       END AS changed_fields
FROM (FROM snapshots JOIN crawl_steps ON round_no = earlier) AS a
FULL JOIN (FROM snapshots JOIN crawl_steps ON round_no = later) AS b USING (later, facility_code)
WHERE a.cells IS DISTINCT FROM b.cells
