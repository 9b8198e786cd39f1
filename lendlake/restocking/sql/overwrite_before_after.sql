WITH publisher_ids AS (
  SELECT publisher_name, min(publisher_id) AS publisher_id FROM publisher GROUP BY ALL
),
new_titles AS (
  SELECT title FROM new_book line
  WHERE NOT EXISTS (
    FROM book b, publisher p
    WHERE p.publisher_id = b.publisher_id AND b.title = line.title
      AND p.publisher_name IS NOT DISTINCT FROM line.publisher_name
      AND b.year_publication IS NOT DISTINCT FROM line.year_publication
  )
),
restocked AS (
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
  UNION ALL
  SELECT (SELECT coalesce(max(book_id), 0) FROM book) + row_number() OVER (
           ORDER BY title NULLS FIRST, publisher_name NULLS FIRST, year_publication NULLS FIRST,
                    amount NULLS FIRST
         ) AS book_id,
         title, NULL::BIGINT AS genre_id, publisher_id, year_publication,
         amount AS available_numbers
  FROM new_book SEMI JOIN new_titles USING (title)
  JOIN publisher_ids USING (publisher_name)
)
SELECT 'before' AS phase, * EXCLUDE (book_id) FROM book
UNION ALL
SELECT 'after', * EXCLUDE (book_id) FROM restocked
