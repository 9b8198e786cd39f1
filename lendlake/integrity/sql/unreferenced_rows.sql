SELECT 'genre' AS table_name, genre_id AS row_id, 'book' AS absent_from
FROM genre ANTI JOIN book USING (genre_id)
UNION ALL
SELECT 'publisher' AS table_name, publisher_id AS row_id, 'book' AS absent_from
FROM publisher ANTI JOIN book USING (publisher_id)
UNION ALL
SELECT 'book' AS table_name, book_id AS row_id, 'book_author' AS absent_from
FROM book ANTI JOIN book_author USING (book_id)
UNION ALL
SELECT 'author' AS table_name, author_id AS row_id, 'book_author' AS absent_from
FROM author ANTI JOIN book_author USING (author_id)
UNION ALL
SELECT 'book' AS table_name, book_id AS row_id, 'book_reader' AS absent_from
FROM book ANTI JOIN book_reader USING (book_id)
UNION ALL
SELECT 'reader' AS table_name, reader_id AS row_id, 'book_reader' AS absent_from
FROM reader ANTI JOIN book_reader USING (reader_id)
