WITH sold_out AS (SELECT book_id FROM book WHERE available_numbers = 0)
SELECT author_id, author_name, count(DISTINCT book_id) AS sold_out_books
FROM book_author JOIN sold_out USING (book_id) JOIN author USING (author_id)
GROUP BY ALL
