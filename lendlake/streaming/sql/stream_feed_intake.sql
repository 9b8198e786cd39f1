WITH messages AS (
  SELECT DISTINCT *, try_cast(regexp_extract(borrow_date, '^\d{4}-\d\d-\d\d') AS DATE) AS borrowed,
         try_cast(regexp_extract(return_date, '^\d{4}-\d\d-\d\d') AS DATE) AS returned
  FROM loan_feed
)
SELECT message_id, book_reader_id, borrowed AS borrow_date, returned AS return_date, CASE
  WHEN book_reader_id IS NULL THEN 'no_loan_id'
  WHEN borrowed IS NULL OR (m.return_date IS NOT NULL AND returned IS NULL) THEN 'bad_date'
  WHEN returned < borrowed THEN 'return_before_borrow'
  WHEN NOT EXISTS (FROM book b WHERE b.book_id = m.book_id) THEN 'unknown_book'
  WHEN NOT EXISTS (FROM reader r WHERE r.reader_id = m.reader_id) THEN 'unknown_reader'
  ELSE 'ok'
END AS status
FROM messages m
