WITH messages AS (SELECT *, changed_at AT TIME ZONE 'UTC' AS moment FROM loan_feed),
lent AS (
  SELECT book_reader_id, min(moment) AS lent_at,
         date_trunc('day', lent_at) + INTERVAL 14 DAY AS deadline
  FROM messages
  WHERE book_reader_id IS NOT NULL AND return_date IS NULL
  GROUP BY book_reader_id
)
SELECT book_reader_id, lent_at,
       min(moment) FILTER (return_date IS NOT NULL AND moment >= lent_at AND moment < deadline)
         AS returned_at,
       CASE WHEN returned_at IS NOT NULL THEN 'returned'
            WHEN deadline <= (SELECT max(moment) FROM messages) THEN 'overdue'
            ELSE 'pending' END AS status
FROM lent JOIN messages USING (book_reader_id)
GROUP BY book_reader_id, lent_at, deadline
