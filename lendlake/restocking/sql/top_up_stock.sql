SELECT book_id, title, genre_id, publisher_id, year_publication,
       available_numbers + if(is_match, delivered, 0) AS available_numbers
FROM book
LEFT JOIN (
  SELECT title, year_publication, sum(amount)::BIGINT AS delivered, true AS is_match
  FROM new_book GROUP BY ALL
) USING (title, year_publication)
