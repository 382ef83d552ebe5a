-- Every facility against every ward: the sole best fit by name, or else the nearest of the best.
-- uses: facilities, ward_distances
WITH compared AS (
    SELECT facility_code, ward_id,
           [[lower(trim(name, ' ')) FOR name IN pair]
            FOR pair IN [[f.state, w.state], [f.lga, w.lga], [f.ward, w.ward]]] AS pairs,
           -- DuckDB counts edits in bytes, so other letters are first mapped to unused ASCII ones.
           [coalesce(levenshtein(
                translate(pair[1], regexp_replace(pair[1] || pair[2], '[[:ascii:]]+', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                translate(pair[2], regexp_replace(pair[1] || pair[2], '[[:ascii:]]+', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ')), 0) FOR pair IN pairs] AS edits
    FROM facilities AS f, wards AS w
), candidates AS (
    SELECT facility_code, ward_id FROM compared WHERE list_max(edits) <= 1
    QUALIFY list_sum(edits) = min(list_sum(edits)) OVER (PARTITION BY facility_code)
), by_name AS (
    SELECT facility_code, min(ward_id) AS ward_id, 'name' AS matched_by
    FROM candidates GROUP BY facility_code HAVING count(*) = 1
), by_place AS (
    SELECT facility_code, first(ward_id ORDER BY floor(km * 1000 + 0.5), ward_id), 'coordinates'
    FROM ward_distances AS d
    WHERE floor(km * 1000 + 0.5) <= 25000 AND facility_code NOT IN (SELECT facility_code FROM by_name)
      AND (facility_code NOT IN (SELECT facility_code FROM candidates)
           OR EXISTS (FROM candidates AS c
                      WHERE c.facility_code = d.facility_code AND c.ward_id = d.ward_id))
    GROUP BY facility_code
)
SELECT facility_code, ward_id, w.state, w.lga, w.ward, coalesce(matched_by, 'none') AS matched_by
FROM facilities
LEFT JOIN (FROM by_name UNION ALL FROM by_place) USING (facility_code)
LEFT JOIN wards AS w USING (ward_id)
