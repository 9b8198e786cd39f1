SELECT * FROM book ORDER BY title NULLS FIRST, year_publication DESC NULLS LAST, book_id
