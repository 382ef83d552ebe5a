-- Beds and staff per state and ownership, each entry once.
-- uses: uploaded_star
SELECT state, ownership, count(*) AS entries,
       sum(greatest(total_number_of_beds, 0))::BIGINT AS beds,
       sum(greatest(number_of_doctors, 0))::BIGINT AS doctors,
       sum(list_sum([greatest(n, 0) FOR n IN [*COLUMNS('^number_of')]]))::BIGINT AS all_staff
FROM (SELECT DISTINCT * EXCLUDE (do_key, day, ss_key, service_name, service_type) FROM uploaded_star)
GROUP BY ALL
