WITH states AS (
  SELECT book_reader_id, book_id, reader_id, borrow_date, return_date, NULL AS valid_from
  FROM book_reader
  UNION ALL
  SELECT book_reader_id, book_id, reader_id,
         try_cast(regexp_extract(borrow_date, '^\d{4}-\d\d-\d\d') AS DATE),
         try_cast(regexp_extract(return_date, '^\d{4}-\d\d-\d\d') AS DATE), changed_at
  FROM loan_feed
  WHERE book_reader_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_reader_id, changed_at ORDER BY message_id DESC) = 1
),
changes AS (
  FROM states
  QUALIFY row(book_id, reader_id, borrow_date, return_date) IS DISTINCT FROM
    lag(row(book_id, reader_id, borrow_date, return_date))
      OVER (PARTITION BY book_reader_id ORDER BY valid_from NULLS FIRST)
)
SELECT book_reader_id, (row_number() OVER loan)::INT AS version_no, book_id, reader_id, borrow_date,
       return_date, valid_from::TIMESTAMP AS valid_from,
       (lead(changes.valid_from) OVER loan)::TIMESTAMP AS valid_to
FROM changes
WINDOW loan AS (PARTITION BY book_reader_id ORDER BY changes.valid_from NULLS FIRST)
