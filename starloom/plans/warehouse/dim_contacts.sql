-- The sets of contacts, by rank.
-- uses: keyed_records
SELECT DISTINCT contacts_key, phone_number, alternate_number, email_address, website
FROM keyed_records ORDER BY contacts_key
