SELECT CASE grouping(genre_id, publisher_id)
         WHEN 0 THEN 'genre_publisher' WHEN 1 THEN 'genre' WHEN 2 THEN 'publisher' ELSE 'all'
       END AS grouped_by,
       genre_id, publisher_id, count(*) AS books, count(DISTINCT title) AS titles,
       sum(available_numbers)::BIGINT AS copies, avg(available_numbers) AS mean_stock,
       count(*) FILTER (available_numbers = 0) AS sold_out
FROM book
GROUP BY CUBE (genre_id, publisher_id)
HAVING count(*) > 0
