WITH texts (table_name, row_id, content, declared) AS (
  SELECT 'author', author_id, author_name, 30 FROM author
  UNION ALL SELECT 'genre', genre_id, genre_name, 30 FROM genre
  UNION ALL SELECT 'publisher', publisher_id, publisher_name, 40 FROM publisher
  UNION ALL SELECT 'reader', reader_id, reader_name, 30 FROM reader
  UNION ALL SELECT 'book', book_id, title, 80 FROM book
)
SELECT table_name, row_id, 'too_long' AS rule FROM texts WHERE length(content) > declared
UNION ALL
SELECT table_name, row_id, 'blank_text' FROM texts WHERE coalesce(content, '') SIMILAR TO ' *'
UNION ALL
SELECT 'book', book_id, 'bad_stock' FROM book WHERE coalesce(available_numbers, -1) < 0
UNION ALL
SELECT 'book_reader', book_reader_id, 'no_borrow_date' FROM book_reader WHERE borrow_date IS NULL
UNION ALL
SELECT 'book_reader', book_reader_id, 'return_before_borrow'
FROM book_reader WHERE return_date < borrow_date
