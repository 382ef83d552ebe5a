-- Captures and failures in sliding windows.
SELECT window_start, count(*) AS captures,
       captures - count(*) FILTER (contains(html, 'view_details')) AS failed,
       count(DISTINCT search_id) AS searches, failed / captures AS failed_share
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, captured_at) - to_minutes(unnest([0, 15, 30, 45]))
             AS window_start
      FROM (SELECT DISTINCT * FROM detail_pages))
GROUP BY window_start
