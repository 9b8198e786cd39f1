WITH RECURSIVE cleaned AS (
  SELECT *, nullif(trim(
    regexp_replace(lower(nfc_normalize(title)), '[\pZ\t-\r\x85]+', ' ', 'g')
  ), '') AS clean
  FROM book
),
links AS (SELECT DISTINCT book_id, clean, author_id FROM cleaned JOIN book_author USING (book_id)),
edges AS (
  SELECT DISTINCT a.book_id, b.book_id AS other_id
  FROM links a JOIN links b USING (clean, author_id)
),
labels (book_id, work_id) USING KEY (book_id) AS (
  SELECT book_id, book_id FROM book
  UNION ALL
  SELECT e.other_id, min(changed.work_id)
  FROM labels changed
  JOIN edges e USING (book_id)
  JOIN recurring.labels known ON known.book_id = e.other_id
  WHERE changed.work_id < known.work_id
  GROUP BY e.other_id
)
SELECT book_id, work_id, count(*) OVER one_work AS editions,
       (sum(available_numbers) OVER one_work)::BIGINT AS work_stock
FROM labels JOIN book USING (book_id)
WINDOW one_work AS (PARTITION BY work_id)
