WITH winners AS (
  FROM loan_feed
  WHERE book_reader_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY book_reader_id ORDER BY changed_at DESC, message_id DESC
  ) = 1
),
still_out AS (
  SELECT reader_id, book_id FROM winners WHERE return_date IS NULL
  UNION ALL
  SELECT reader_id, book_id FROM book_reader ANTI JOIN winners USING (book_reader_id)
  WHERE return_date IS NULL
)
SELECT reader_id, count(*) AS open_loans, count(DISTINCT book_id) AS books
FROM still_out
WHERE reader_id IS NOT NULL
GROUP BY reader_id
