-- Each facility with the newest details among all the facilities that it can reach.
-- uses: duplicate_facility_pairs
WITH RECURSIVE links(a, b) AS (
    SELECT code_a, code_b FROM duplicate_facility_pairs
    UNION ALL
    SELECT code_b, code_a FROM duplicate_facility_pairs
), reach(origin, member) AS (
    SELECT facility_code, facility_code FROM facilities
    UNION
    SELECT origin, b FROM reach JOIN links ON member = a
), newest AS (
    SELECT *, row_number() OVER (ORDER BY scraped_at, record_id) AS recency
    FROM clean_records SEMI JOIN facilities USING (record_id))
SELECT origin AS facility_code, arg_max(member, recency) AS master_code, count(*) AS group_size,
       arg_max(COLUMNS(['facility_name', 'phone_number', 'email_address', 'number_of_doctors']),
               recency)
FROM reach JOIN newest ON member = newest.facility_code
GROUP BY origin
