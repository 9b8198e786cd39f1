WITH observed AS (
  SELECT genre_id, coalesce(return_date <= DATE '2024-12-31', false) AS is_back,
         (if(is_back, return_date, DATE '2024-12-31') - borrow_date + 1)::INT AS days
  FROM book_reader JOIN book USING (book_id) JOIN genre USING (genre_id)
  WHERE borrow_date <= DATE '2024-12-31' AND borrow_date <= coalesce(return_date, borrow_date)
),
steps AS (SELECT genre_id, days, count(*) AS returned FROM observed WHERE is_back GROUP BY ALL),
risks AS (
  SELECT genre_id, s.days, count(*) AS at_risk, returned
  FROM steps s JOIN observed o USING (genre_id)
  WHERE o.days >= s.days
  GROUP BY ALL
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY genre_id ORDER BY days) AS still_out
FROM risks
