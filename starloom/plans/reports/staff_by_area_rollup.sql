-- Totals at four levels of area.
-- uses: facilities
SELECT ['ward', 'lga', 'state', 'all'][1 + bit_count(grouping(state, lga, ward))] AS area_level,
       state, lga, ward, count(*) AS facilities,
       coalesce(sum(total_number_of_beds), 0)::BIGINT AS beds,
       coalesce(sum(number_of_doctors), 0)::BIGINT AS doctors,
       coalesce(sum(number_of_nurses), 0)::BIGINT AS nurses,
       coalesce(sum(list_sum([*COLUMNS('^number_of')])), 0)::BIGINT AS all_staff
FROM facilities GROUP BY ROLLUP (state, lga, ward)
