SELECT *,
       (SELECT coalesce(max(book_id), 0) FROM book) + row_number() OVER (
         ORDER BY title NULLS FIRST, publisher_name NULLS FIRST, year_publication NULLS FIRST,
                  amount NULLS FIRST
       ) AS book_id
FROM new_book
