SELECT book_id, title, year_publication
FROM book JOIN genre USING (genre_id)
WHERE genre_name = 'Сыскная проза' AND year_publication BETWEEN 2017 AND 2024
