-- Totals for every subset of four columns.
-- uses: facilities
SELECT grouping(state, ownership, facility_level, operation_status)::INTEGER AS rolled_up,
       state, ownership, facility_level, operation_status, count(*) AS facilities,
       count(*) FILTER (number_of_doctors > 0) AS with_doctor,
       coalesce(sum(total_number_of_beds), 0)::BIGINT AS beds, avg(number_of_doctors) AS mean_doctors
FROM facilities GROUP BY CUBE (state, ownership, facility_level, operation_status)
