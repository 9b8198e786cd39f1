WITH listed AS (FROM book JOIN genre USING (genre_id) JOIN publisher USING (publisher_id)),
gaps AS (
  SELECT *, available_numbers - (SELECT round(avg(available_numbers))::BIGINT FROM listed) AS gap
  FROM listed
)
SELECT title, genre_name, publisher_name,
       if(gap = 0, 'равно среднему', if(gap > 0, 'больше на ', 'меньше на ') || abs(gap) || '.0')
         AS deviation
FROM gaps
ORDER BY title NULLS FIRST, deviation NULLS FIRST, book_id
