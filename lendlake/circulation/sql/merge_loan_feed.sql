WITH winners AS (
  FROM loan_feed
  WHERE book_reader_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY book_reader_id ORDER BY changed_at DESC, message_id DESC
  ) = 1
)
SELECT book_reader_id, book_id, reader_id,
       try_cast(regexp_extract(borrow_date, '^\d{4}-\d\d-\d\d') AS DATE) AS borrow_date,
       try_cast(regexp_extract(return_date, '^\d{4}-\d\d-\d\d') AS DATE) AS return_date
FROM winners
UNION ALL
FROM book_reader ANTI JOIN winners USING (book_reader_id)
