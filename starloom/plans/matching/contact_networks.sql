-- Each facility with all the facilities that it can reach through shared contacts.
-- uses: facilities
WITH RECURSIVE contacts AS (
    FROM (SELECT facility_code,
                 regexp_replace(unnest([phone_number, alternate_number]), '\D', '', 'g') AS contact
          FROM facilities)
    WHERE length(contact) >= 7 AND replace(contact, contact[1], '') <> ''
    UNION
    SELECT facility_code, lower(trim(email_address, ' ')) FROM facilities
    WHERE contains(email_address, '@')
), telling AS (
    FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) BETWEEN 2 AND 10
), links(a, b) AS (
    SELECT x.facility_code, y.facility_code FROM telling AS x JOIN telling AS y USING (contact)
), reach(origin, member) AS (
    SELECT a, b FROM links
    UNION
    SELECT origin, b FROM reach JOIN links ON member = a)
SELECT origin AS facility_code, min(member) AS network_code, count(*) AS network_size,
       count(DISTINCT state) AS states
FROM reach JOIN facilities ON member = facilities.facility_code
GROUP BY origin
