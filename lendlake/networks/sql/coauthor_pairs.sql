WITH links AS (
  SELECT DISTINCT book_id, author_id
  FROM book_author JOIN book USING (book_id) JOIN author USING (author_id)
),
usage AS (SELECT book_id, count(*) AS loans FROM book_reader GROUP BY book_id)
SELECT a.author_id, b.author_id AS coauthor_id, count(*) AS books,
       coalesce(sum(loans), 0)::BIGINT AS loans
FROM links a JOIN links b USING (book_id) LEFT JOIN usage USING (book_id)
WHERE a.author_id < b.author_id
GROUP BY ALL
