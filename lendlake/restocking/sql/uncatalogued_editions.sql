SELECT title, publisher_name, year_publication FROM new_book
EXCEPT
SELECT b.title, p.publisher_name, b.year_publication
FROM book b, publisher p WHERE p.publisher_id = b.publisher_id
