WITH orphans (table_name, row_id, key_column, missing_id) AS (
  SELECT 'book', book_id, 'genre_id', genre_id
  FROM book ANTI JOIN genre USING (genre_id)
  UNION ALL
  SELECT 'book', book_id, 'publisher_id', publisher_id
  FROM book ANTI JOIN publisher USING (publisher_id)
  UNION ALL
  SELECT 'book_author', book_author_id, 'book_id', book_id
  FROM book_author ANTI JOIN book USING (book_id)
  UNION ALL
  SELECT 'book_author', book_author_id, 'author_id', author_id
  FROM book_author ANTI JOIN author USING (author_id)
  UNION ALL
  SELECT 'book_reader', book_reader_id, 'book_id', book_id
  FROM book_reader ANTI JOIN book USING (book_id)
  UNION ALL
  SELECT 'book_reader', book_reader_id, 'reader_id', reader_id
  FROM book_reader ANTI JOIN reader USING (reader_id)
)
SELECT * FROM orphans WHERE missing_id IS NOT NULL
