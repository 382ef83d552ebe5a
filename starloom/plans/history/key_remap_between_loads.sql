-- Each institution's rank in a crawl and in the one before.
-- uses: keyed_records, crawl_steps
WITH ranked AS (
    SELECT DISTINCT round_no, institution_key, facility_code,
           dense_rank() OVER (PARTITION BY round_no ORDER BY institution_key)::INTEGER AS place
    FROM keyed_records)
SELECT later AS round_no, a.place AS old_key, b.place AS new_key,
       coalesce(a.facility_code, b.facility_code) AS facility_code,
       CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'dropped'
            WHEN old_key = new_key THEN 'kept' ELSE 'shifted' END AS outcome
FROM (FROM ranked JOIN crawl_steps ON round_no = earlier) AS a
FULL JOIN (FROM ranked JOIN crawl_steps ON round_no = later) AS b USING (later, institution_key)
