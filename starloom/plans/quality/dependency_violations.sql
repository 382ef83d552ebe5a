-- How far each assumed dependency is from holding, per crawl.
-- uses: clean_records
WITH pairs AS (
    SELECT round_no, unnest([
        ['facility_code', 'facility_name', facility_code, facility_name],
        ['facility_code', 'number_of_doctors', facility_code, number_of_doctors::VARCHAR],
        ['registration_no', 'facility_code', registration_no, facility_code],
        ['phone_number', 'facility_code', phone_number, facility_code],
        ['ward', 'lga', ward, lga],
        ['lga', 'state', lga, state],
        ['ownership_type', 'ownership', ownership_type, ownership]]) AS pair
    FROM clean_records
), determinants AS (
    SELECT round_no, pair[1] AS determinant, pair[2] AS dependent, pair[3] AS value,
           map_values(histogram(pair[4]) FILTER (pair[3] IS NOT NULL)) AS votes
    FROM pairs GROUP BY ALL)
SELECT round_no, determinant, dependent, count(votes) AS determinant_values,
       count(*) FILTER (len(votes) > 1) AS violating_values,
       coalesce(sum(list_sum(votes) - list_max(votes)), 0)::BIGINT AS records_to_fix
FROM determinants GROUP BY ALL
