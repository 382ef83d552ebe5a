-- The combinations of yes/no services, by rank.
-- uses: keyed_records
SELECT DISTINCT cs_key, COLUMNS('_patient_|^(onsite|mortuary|ambulance)_')
FROM keyed_records ORDER BY cs_key
