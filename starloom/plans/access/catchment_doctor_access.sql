-- Each ward's share of the doctors within 25 km.
-- uses: ward_distances
SELECT ward_id, count(ratio) AS suppliers, 1e4 * coalesce(sum(ratio), 0) AS doctors_per_10k
FROM located_wards
LEFT JOIN (
    SELECT ward_id, number_of_doctors / sum(population) OVER (PARTITION BY facility_code) AS ratio
    FROM ward_distances
    WHERE is_operating AND number_of_doctors > 0 AND population > 0 AND km <= 25) USING (ward_id)
WHERE population > 0
GROUP BY ward_id
