WITH pairs AS (
  SELECT DISTINCT reader_id, book_id FROM book_reader
  WHERE reader_id IS NOT NULL AND book_id IS NOT NULL
)
SELECT a.book_id,
       (row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id))::INT AS place,
       b.book_id AS other_book_id, count(*) AS shared_readers
FROM pairs a JOIN pairs b USING (reader_id)
WHERE a.book_id <> b.book_id
GROUP BY a.book_id, b.book_id
HAVING count(*) >= 3
QUALIFY place <= 5
