-- Each state's first ten by doctors.
-- uses: facilities
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY number_of_doctors DESC, facility_code)::INTEGER
           AS place,
       facility_code, facility_name, number_of_doctors,
       number_of_doctors / sum(number_of_doctors) OVER (PARTITION BY state) AS state_share
FROM facilities WHERE number_of_doctors > 0
QUALIFY place <= 10
