-- Each facility's part of the star of all uploads.
-- uses: every_upload as csv_files, uploaded_star
SELECT facility_code, count(DISTINCT institution_key) AS institutions,
       count(DISTINCT loc_key) AS locations, count(DISTINCT do_key) AS days,
       count(DISTINCT ss_key) AS services, count(*) AS fact_rows
FROM uploaded_star GROUP BY facility_code
