-- The answers for each yes/no service per state and level.
-- uses: facilities
SELECT state, facility_level, field_name,
       count(*) FILTER (lower(trim(answer, ' ')) = 'yes') AS yes_count,
       count(*) FILTER (lower(trim(answer, ' ')) = 'no') AS no_count,
       count(*) - yes_count - no_count AS unknown_count,
       yes_count / nullif(yes_count + no_count, 0) AS yes_share
FROM facilities
UNPIVOT INCLUDE NULLS (answer FOR field_name IN (COLUMNS('_patient_|^(onsite|mortuary|ambulance)_')))
GROUP BY state, facility_level, field_name
