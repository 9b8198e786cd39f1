WITH names AS (SELECT DISTINCT genre_name FROM genre WHERE genre_name IS NOT NULL),
years AS (SELECT DISTINCT year_publication AS after_year FROM book WHERE after_year IS NOT NULL),
listed AS (FROM book JOIN genre USING (genre_id) JOIN publisher USING (publisher_id))
SELECT n.genre_name, y.after_year, count(l.book_id) AS books,
       count(*) FILTER (l.available_numbers > 0) AS in_stock
FROM names n
JOIN years y ON true
LEFT JOIN listed l ON l.genre_name = n.genre_name AND l.year_publication > y.after_year
GROUP BY ALL
