WITH measured AS (
  SELECT *, CASE WHEN return_date >= borrow_date THEN return_date - borrow_date + 1 END AS days
  FROM book_reader
),
favourite AS (
  SELECT reader_id, genre_id
  FROM book_reader JOIN book USING (book_id) JOIN genre USING (genre_id)
  GROUP BY reader_id, genre_id
  QUALIFY row_number() OVER (PARTITION BY reader_id ORDER BY count(*) DESC, genre_id) = 1
)
SELECT reader_id, count(book_reader_id) AS loans, count(DISTINCT book_id) AS books,
       count(book_reader_id) FILTER (return_date IS NULL) AS open_loans,
       count(*) FILTER (days > 14) AS long_loans, avg(days) AS mean_days,
       max(borrow_date) AS last_borrowed, min(genre_id) AS top_genre_id
FROM reader LEFT JOIN measured USING (reader_id) LEFT JOIN favourite USING (reader_id)
GROUP BY reader_id
