-- The institutions that have a fact row with a doctor.
-- uses: fact_personnel, dim_institutions
SELECT institution_key, facility_name FROM dim_institutions
WHERE institution_key IN (SELECT institution_key FROM fact_personnel WHERE number_of_doctors > 0)
ORDER BY institution_key
