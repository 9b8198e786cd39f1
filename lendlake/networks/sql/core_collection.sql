WITH RECURSIVE pairs AS (
  SELECT DISTINCT reader_id, book_id FROM book_reader
  WHERE reader_id IS NOT NULL AND book_id IS NOT NULL
),
peeled AS (
  SELECT reader_id, book_id, false AS is_stable FROM pairs
  UNION ALL
  SELECT reader_id, book_id, bool_and(stays) OVER ()
  FROM (
    SELECT *, count(*) OVER (PARTITION BY reader_id) >= 5
              AND count(*) OVER (PARTITION BY book_id) >= 5 AS stays
    FROM peeled WHERE NOT is_stable
  )
  QUALIFY stays
)
SELECT 'reader' AS kind, reader_id AS member_id, count(*) AS partners
FROM peeled WHERE is_stable GROUP BY reader_id
UNION ALL
SELECT 'book', book_id, count(*) FROM peeled WHERE is_stable GROUP BY book_id
