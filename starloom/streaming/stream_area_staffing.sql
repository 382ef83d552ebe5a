-- The totals of the operating facilities per lga.
-- uses: operating_facilities
SELECT state, lga, count(*) AS facilities, coalesce(sum(number_of_doctors), 0)::BIGINT AS doctors,
       coalesce(sum(total_number_of_beds), 0)::BIGINT AS beds
FROM operating_facilities GROUP BY ALL
