WITH audited (table_name, key_column, key_value) AS (
  SELECT 'author', 'author_id', author_id FROM author
  UNION ALL SELECT 'genre', 'genre_id', genre_id FROM genre
  UNION ALL SELECT 'publisher', 'publisher_id', publisher_id FROM publisher
  UNION ALL SELECT 'reader', 'reader_id', reader_id FROM reader
  UNION ALL SELECT 'book', 'book_id', book_id FROM book
  UNION ALL SELECT 'book_author', 'book_author_id', book_author_id FROM book_author
  UNION ALL SELECT 'book_reader', 'book_reader_id', book_reader_id FROM book_reader
  UNION ALL SELECT 'loan_feed', 'message_id', message_id FROM loan_feed
  UNION ALL SELECT 'loan_feed', 'book_reader_id', book_reader_id FROM loan_feed
)
SELECT *, count(*) AS row_count FROM audited
GROUP BY table_name, key_column, key_value
HAVING key_value IS NULL OR row_count > 1
