SELECT b.title, p.publisher_name, b.year_publication
FROM book b, genre g, publisher p
WHERE g.genre_id = b.genre_id AND p.publisher_id = b.publisher_id
  AND g.genre_name = 'Сыскная проза' AND b.year_publication > 2016
ORDER BY b.year_publication DESC, b.title NULLS FIRST, b.book_id
