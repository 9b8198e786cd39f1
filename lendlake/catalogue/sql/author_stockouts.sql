WITH credited AS (
  SELECT a.author_name, b.available_numbers AS stock
  FROM book_author link, author a, book b
  WHERE a.author_id = link.author_id AND b.book_id = link.book_id
),
per_name AS (
  SELECT author_name, count(*) FILTER (stock = 0) AS sold_out, max(stock) AS most
  FROM credited GROUP BY ALL
)
SELECT author_name, if(sold_out > 0, sold_out::VARCHAR, 'нет') AS out_of_stock
FROM per_name
WHERE sold_out > 0
   OR (most > 0 AND author_name NOT IN (SELECT author_name FROM per_name WHERE sold_out > 0))
ORDER BY author_name NULLS FIRST
