SELECT * FROM book WHERE title IN (SELECT title FROM new_book)
