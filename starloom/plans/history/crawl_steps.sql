-- Every crawl but the first, with the one before it.
SELECT round_no AS later, lag(round_no) OVER (ORDER BY round_no) AS earlier
FROM (SELECT DISTINCT round_no FROM facility_records)
QUALIFY earlier IS NOT NULL
