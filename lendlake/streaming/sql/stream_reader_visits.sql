WITH messages AS (
  SELECT DISTINCT *, changed_at AT TIME ZONE 'UTC' AS moment
  FROM loan_feed WHERE reader_id IS NOT NULL
),
paused AS (
  SELECT *, moment > lag(moment) OVER (PARTITION BY reader_id ORDER BY moment) + INTERVAL 30 MINUTE
              AS after_pause
  FROM messages
),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY reader_id ORDER BY moment) AS visit
  FROM paused
)
SELECT reader_id, min(moment) AS first_at, max(moment) AS last_at, count(*) AS messages,
       count(return_date) AS return_messages
FROM numbered
GROUP BY reader_id, visit
