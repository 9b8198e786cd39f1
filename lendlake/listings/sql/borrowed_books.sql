SELECT book_id, title, loans
FROM book JOIN (SELECT book_id, count(*) AS loans FROM book_reader GROUP BY ALL) USING (book_id)
