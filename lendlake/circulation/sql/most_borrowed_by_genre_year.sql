SELECT genre_id, year(borrow_date)::INT AS borrow_year, book_id, title, count(*) AS loans
FROM book_reader JOIN book USING (book_id) JOIN genre USING (genre_id)
WHERE borrow_date IS NOT NULL
GROUP BY genre_id, borrow_year, book_id, title
QUALIFY rank() OVER (PARTITION BY genre_id, borrow_year ORDER BY loans DESC) = 1
