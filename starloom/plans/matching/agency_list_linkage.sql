-- Each entry's best candidate: by code, then by phone, then by name.
-- uses: facilities
WITH entries AS (
    SELECT DISTINCT *, regexp_replace(phone_number, '\D', '', 'g') AS phone,
           regexp_replace(lower(facility_name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key
    FROM agency_entries
), phones AS (
    SELECT facility_code, regexp_replace(phone_number, '\D', '', 'g') AS phone FROM facilities
    QUALIFY length(phone) >= 7 AND count(*) OVER (PARTITION BY phone) = 1
), candidates(entry_id, matched_code, matched_by, edits) AS (
    SELECT entry_id, f.facility_code, 'code', -2
    FROM entries AS e JOIN facilities AS f ON trim(e.facility_code, ' ') = f.facility_code
    UNION ALL
    SELECT entry_id, phones.facility_code, 'phone', -1 FROM entries JOIN phones USING (phone)
    UNION ALL
    SELECT entry_id, f.facility_code, 'name',
       -- DuckDB counts edits in bytes, so other letters are first mapped to unused ASCII ones.
       levenshtein(
           translate(e.name_key, regexp_replace(e.name_key || f.name_key, '[a-z0-9]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
           translate(f.name_key, regexp_replace(e.name_key || f.name_key, '[a-z0-9]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits
    FROM entries AS e
    JOIN facilities AS f ON lower(trim(e.state, ' ')) = lower(trim(f.state, ' '))
                        AND lower(trim(e.lga, ' ')) = lower(trim(f.lga, ' '))
    WHERE e.name_key <> '' AND f.name_key <> '' AND edits <= 2)
SELECT entry_id, list_name, matched_code, coalesce(matched_by, 'none') AS matched_by
FROM entries LEFT JOIN candidates USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edits, matched_code) = 1
