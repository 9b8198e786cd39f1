WITH publisher_ids AS (
  SELECT publisher_name, min(publisher_id) AS publisher_id FROM publisher GROUP BY ALL
)
SELECT (SELECT coalesce(max(book_id), 0) FROM book) + row_number() OVER (
         ORDER BY title NULLS FIRST, publisher_name NULLS FIRST, year_publication NULLS FIRST,
                  amount NULLS FIRST
       ) AS book_id,
       title, NULL::BIGINT AS genre_id, publisher_id, year_publication, amount AS available_numbers
FROM new_book
JOIN publisher_ids USING (publisher_name)
