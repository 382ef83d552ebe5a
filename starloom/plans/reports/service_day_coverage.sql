-- The providers per official lga, service type and weekday.
-- uses: operating_facilities, first_normal_form
WITH grid AS (
    SELECT *, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
           AS day
    FROM (SELECT DISTINCT state, lga, unnest((SELECT list(service_type) FROM service_types))
          AS service_type FROM wards)
), offers AS (
    SELECT f.facility_code, state, lga, service_type, day
    FROM operating_facilities AS f JOIN first_normal_form USING (record_id)
    WHERE service_name IS NOT NULL)
SELECT g.*, count(DISTINCT facility_code) AS providers, providers = 0 AS is_gap
FROM grid AS g
LEFT JOIN offers AS o
       ON lower(trim(g.state, ' ')) = lower(trim(o.state, ' '))
      AND lower(trim(g.lga, ' ')) = lower(trim(o.lga, ' '))
      AND g.service_type = o.service_type AND lower(g.day) = lower(o.day)
GROUP BY g.state, g.lga, g.service_type, g.day
