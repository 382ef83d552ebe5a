-- Institutions with a doctor per state, service and weekday.
-- uses: uploaded_star
SELECT state, service_name, count(DISTINCT institution_key) AS institutions,
       count(DISTINCT institution_key) FILTER (lower(day) = 'monday') AS monday,
       count(DISTINCT institution_key) FILTER (lower(day) = 'tuesday') AS tuesday,
       count(DISTINCT institution_key) FILTER (lower(day) = 'wednesday') AS wednesday,
       count(DISTINCT institution_key) FILTER (lower(day) = 'thursday') AS thursday,
       count(DISTINCT institution_key) FILTER (lower(day) = 'friday') AS friday,
       count(DISTINCT institution_key) FILTER (lower(day) = 'saturday') AS saturday,
       count(DISTINCT institution_key) FILTER (lower(day) = 'sunday') AS sunday
FROM uploaded_star
WHERE number_of_doctors > 0 AND service_name IS NOT NULL
GROUP BY ALL
