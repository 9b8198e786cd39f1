WITH new_titles AS (
  SELECT title FROM new_book line
  WHERE NOT EXISTS (
    FROM book b, publisher p
    WHERE p.publisher_id = b.publisher_id AND b.title = line.title
      AND p.publisher_name IS NOT DISTINCT FROM line.publisher_name
      AND b.year_publication IS NOT DISTINCT FROM line.year_publication
  )
),
added AS (
  SELECT book_id, title, genre_id, publisher_id, year_publication,
         available_numbers + if(is_match, delivered, 0) AS available_numbers
  FROM book
  LEFT JOIN (
    SELECT title, year_publication, sum(amount)::BIGINT AS delivered, true AS is_match
    FROM new_book GROUP BY ALL
  ) USING (title, year_publication)
),
overwritten AS (
  SELECT book.* REPLACE (if(line.title IS NULL, available_numbers, amount) AS available_numbers)
  FROM book
  LEFT JOIN (
    FROM new_book ANTI JOIN new_titles USING (title)
    QUALIFY row_number() OVER (
      PARTITION BY title
      ORDER BY publisher_name DESC NULLS LAST, year_publication DESC NULLS LAST,
               amount DESC NULLS LAST
    ) = 1
  ) line ON line.title = book.title
)
SELECT book_id, book.available_numbers AS stock_before, added.available_numbers AS stock_added,
       overwritten.available_numbers AS stock_overwritten
FROM book JOIN added USING (book_id) JOIN overwritten USING (book_id)
WHERE stock_added IS DISTINCT FROM stock_overwritten
