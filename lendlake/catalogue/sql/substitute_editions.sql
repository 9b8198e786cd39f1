WITH credited AS (FROM book JOIN book_author USING (book_id)),
best AS (
  SELECT wanted.book_id, other.book_id AS substitute_id, other.available_numbers AS substitute_stock
  FROM credited wanted JOIN credited other USING (title, author_id)
  WHERE wanted.available_numbers = 0 AND other.available_numbers > 0
  QUALIFY row_number() OVER (
    PARTITION BY wanted.book_id
    ORDER BY other.available_numbers DESC, other.year_publication DESC NULLS LAST, other.book_id
  ) = 1
)
SELECT book_id, title, substitute_id, substitute_stock
FROM book LEFT JOIN best USING (book_id)
WHERE available_numbers = 0
