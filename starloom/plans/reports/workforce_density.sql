-- Staff and beds per 10,000 people in each official lga.
-- uses: operating_facilities
SELECT a.state, a.lga, population, count(facility_code) AS facilities,
       1e4 * coalesce(sum(number_of_doctors), 0) / nullif(population, 0) AS doctors_per_10k,
       1e4 * coalesce(sum(list_sum([number_of_nurses, number_of_midwifes, number_of_nm])), 0)
           / nullif(population, 0) AS nurses_per_10k,
       1e4 * coalesce(sum(total_number_of_beds), 0) / nullif(population, 0) AS beds_per_10k
FROM (SELECT state, lga, sum(greatest(population, 0))::BIGINT AS population FROM wards GROUP BY ALL) a
LEFT JOIN operating_facilities AS f
       ON lower(trim(a.state, ' ')) = lower(trim(f.state, ' '))
      AND lower(trim(a.lga, ' ')) = lower(trim(f.lga, ' '))
GROUP BY a.state, a.lga, population
