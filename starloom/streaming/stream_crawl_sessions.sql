-- Each search's captures, cut at pauses of more than ten minutes.
WITH pauses AS (
    SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY search_id ORDER BY captured_at)
                            + INTERVAL 10 MINUTES AS is_pause
    FROM (SELECT DISTINCT * EXCLUDE html FROM detail_pages))
SELECT search_id, min(captured_at) AS first_at, max(captured_at) AS last_at, count(*) AS captures,
       count(DISTINCT (page_no, slot_no)) AS slots
FROM (SELECT *, count(*) FILTER (is_pause) OVER (PARTITION BY search_id ORDER BY captured_at)
             AS session_no FROM pauses)
GROUP BY search_id, session_no
