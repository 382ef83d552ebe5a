-- Each profession's share of the staff per state and level.
-- uses: facility_counts
SELECT state, facility_level, field_name AS cadre, count(stated_count) AS reporting,
       count(*) FILTER (stated_count > 0) AS staffed, coalesce(sum(stated_count), 0)::BIGINT AS staff,
       staff / nullif(sum(staff) OVER (PARTITION BY state, facility_level), 0) AS staff_share
FROM facility_counts WHERE field_name <> 'total_number_of_beds'
GROUP BY state, facility_level, field_name
