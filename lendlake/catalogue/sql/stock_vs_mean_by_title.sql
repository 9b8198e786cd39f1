WITH gaps AS (SELECT *, available_numbers - round(avg(available_numbers) OVER ()) AS gap FROM book),
averaged AS (
  SELECT title, genre_name, publisher_name, gap,
         sum(abs(gap)) OVER side / count(*) OVER side AS mean_gap
  FROM gaps JOIN genre USING (genre_id) JOIN publisher USING (publisher_id)
  WHERE gap IS NOT NULL
  WINDOW side AS (PARTITION BY title, sign(gap))
)
SELECT DISTINCT title, genre_name, publisher_name,
       if(gap = 0, 'равно среднему', if(gap > 0, 'больше на ', 'меньше на ') || mean_gap)
         AS deviation
FROM averaged
