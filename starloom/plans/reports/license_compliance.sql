-- Facilities without registration or license per lga, ranked within the state.
-- uses: operating_facilities
SELECT state, lga, count(*) AS operating,
       operating - count(*) FILTER (registration_status = 'Registered') AS unregistered,
       operating - count(*) FILTER (license_status = 'Licensed') AS unlicensed,
       operating - count(*) FILTER (registration_status = 'Registered' AND license_status = 'Licensed')
           AS in_breach,
       in_breach / operating AS breach_share,
       rank() OVER (PARTITION BY state ORDER BY in_breach DESC)::INTEGER AS place_in_state
FROM operating_facilities GROUP BY state, lga
