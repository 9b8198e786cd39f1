SELECT b.title AS "Название", p.publisher_name AS "Издательство", b.year_publication AS "Год"
FROM book b, genre g, publisher p
WHERE g.genre_id = b.genre_id AND p.publisher_id = b.publisher_id
  AND g.genre_name = 'Семейная сага' AND b.year_publication > 2016
ORDER BY b.year_publication DESC, b.title NULLS FIRST, b.book_id
