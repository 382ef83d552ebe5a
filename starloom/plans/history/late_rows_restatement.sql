-- State totals per crawl, from the records that landed in time and from all.
-- uses: clean_records
WITH timely AS (
    SELECT record_id FROM facility_records
    QUALIFY landed_at < date_trunc('month', min(scraped_at) OVER (PARTITION BY round_no))
                        + INTERVAL 1 MONTH
), snapshots AS (
    FROM (SELECT *, true AS is_final FROM clean_records
          UNION ALL
          SELECT *, false FROM clean_records SEMI JOIN timely USING (record_id))
    WHERE facility_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_final, round_no, facility_code
                               ORDER BY scraped_at DESC, record_id DESC) = 1)
SELECT round_no, state,
       count(*) FILTER (NOT is_final) AS reported_facilities,
       count(*) FILTER (is_final) AS final_facilities,
       sum(if(is_final, 0, greatest(number_of_doctors, 0)))::BIGINT AS reported_doctors,
       sum(if(is_final, greatest(number_of_doctors, 0), 0))::BIGINT AS final_doctors,
       reported_facilities <> final_facilities OR reported_doctors <> final_doctors AS is_restated
FROM snapshots GROUP BY round_no, state
