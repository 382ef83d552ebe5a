-- The rules that each record breaks.
-- uses: parse_lists
WITH failed AS (
    SELECT record_id FROM clean_records
    WHERE COLUMNS(* EXCLUDE (record_id, round_no, scraped_at)) IS NULL
), checked AS (
    SELECT record_id, facility_code,
           facility_code IS NULL AS missing_code,
           facility_name IS NULL AS missing_name,
           least(*COLUMNS('number_of')) < 0 AS negative_count,
           (longitude IS NULL) <> (latitude IS NULL) OR longitude = 0 AND latitude = 0
               OR abs(longitude) > 180 OR abs(latitude) > 90 AS bad_coordinates,
           start_date > scraped_at AS future_start,
           record_id IN (
               SELECT record_id FROM parse_lists
               WHERE field_name = 'days_of_operation'
                 AND NOT regexp_full_match(item_text, '(Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day')
           ) AS unknown_day,
           state || lga || ward IS NOT NULL AND NOT EXISTS (
               FROM wards AS w
               WHERE lower(trim(w.state, ' ')) = lower(trim(r.state, ' '))
                 AND lower(trim(w.lga, ' ')) = lower(trim(r.lga, ' '))
                 AND lower(trim(w.ward, ' ')) = lower(trim(r.ward, ' '))) AS unknown_area
    FROM clean_records AS r ANTI JOIN failed USING (record_id))
SELECT record_id, rule_name, facility_code
FROM checked UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id, facility_code))))
WHERE is_broken
UNION ALL
SELECT record_id, 'failed_listing', NULL FROM failed
