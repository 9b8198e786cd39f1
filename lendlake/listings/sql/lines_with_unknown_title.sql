SELECT * FROM new_book WHERE title NOT IN (SELECT title FROM book WHERE title IS NOT NULL)
