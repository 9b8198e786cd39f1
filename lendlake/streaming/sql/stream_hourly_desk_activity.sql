SELECT date_trunc('hour', changed_at AT TIME ZONE 'UTC') AS hour_start, genre_id,
       count(*) FILTER (return_date IS NULL) AS lend_messages, count(return_date) AS return_messages
FROM (SELECT DISTINCT * FROM loan_feed) LEFT JOIN book USING (book_id)
GROUP BY ALL
