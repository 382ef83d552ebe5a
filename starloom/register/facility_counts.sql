-- One row per facility and count of beds or staff.
-- uses: facilities
FROM (SELECT facility_code, state, facility_level, COLUMNS('number_of') FROM facilities)
UNPIVOT INCLUDE NULLS (stated_count FOR field_name IN (COLUMNS('number_of')))
