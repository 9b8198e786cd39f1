SELECT book_id, title, genre_name, publisher_name, year_publication, available_numbers,
       coalesce(names, []) AS authors,
       (SELECT count(*) FROM book_reader l WHERE l.book_id = b.book_id) AS loans,
       (SELECT count(*) FROM book_reader l WHERE l.book_id = b.book_id AND return_date IS NULL)
         AS open_loans
FROM book b
LEFT JOIN genre USING (genre_id)
LEFT JOIN publisher USING (publisher_id)
LEFT JOIN (
  SELECT book_id, list(author_name ORDER BY author_id) AS names
  FROM (SELECT DISTINCT book_id, author_id FROM book_author) JOIN author USING (author_id)
  WHERE author_name IS NOT NULL
  GROUP BY book_id
) USING (book_id)
