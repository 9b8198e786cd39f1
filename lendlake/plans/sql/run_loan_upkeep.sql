WITH winners AS (
  SELECT changed_at < TIMESTAMP '2025-02-01' AS is_early, book_reader_id, book_id, reader_id,
         try_cast(regexp_extract(borrow_date, '^\d{4}-\d\d-\d\d') AS DATE) AS borrow_date,
         try_cast(regexp_extract(return_date, '^\d{4}-\d\d-\d\d') AS DATE) AS return_date
  FROM loan_feed
  WHERE book_reader_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY book_reader_id, is_early ORDER BY changed_at DESC, message_id DESC
  ) = 1
),
early AS (SELECT * EXCLUDE (is_early) FROM winners WHERE is_early),
late AS (SELECT * EXCLUDE (is_early) FROM winners WHERE NOT is_early),
merged AS (FROM early UNION ALL FROM book_reader ANTI JOIN early USING (book_reader_id)),
gone_book AS (
  SELECT book_id FROM book
  WHERE book_id IN (SELECT book_id FROM withdrawal)
     OR genre_id IN (SELECT genre_id FROM genre SEMI JOIN withdrawal USING (genre_id))
     OR publisher_id IN (SELECT publisher_id FROM publisher SEMI JOIN withdrawal USING (publisher_id))
),
gone_reader AS (SELECT reader_id FROM reader SEMI JOIN withdrawal USING (reader_id)),
held AS (
  SELECT *, 'live' AS destination FROM late
  UNION ALL
  SELECT *, if(return_date < DATE '2025-02-01', strftime(return_date, '%Y-%m'), 'live')
  FROM merged
  ANTI JOIN gone_book USING (book_id)
  ANTI JOIN gone_reader USING (reader_id)
  ANTI JOIN late USING (book_reader_id)
)
SELECT *, CASE WHEN book_id IS NOT NULL THEN
            count(*) FILTER (destination = 'live') OVER (PARTITION BY book_id)
          END AS live_book_loans
FROM held
