WITH links AS (SELECT DISTINCT book_id, author_id FROM book_author JOIN book USING (book_id))
SELECT author_id, author_name, count(DISTINCT book_id) AS books, count(book_reader_id) AS loans,
       count(DISTINCT reader_id) AS readers, rank() OVER (ORDER BY loans DESC) AS loan_rank
FROM author LEFT JOIN links USING (author_id) LEFT JOIN book_reader USING (book_id)
GROUP BY author_id, author_name
