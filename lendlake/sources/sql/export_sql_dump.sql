WITH cells (table_name, source_id, place, parent, number, text) AS (
  SELECT 'author', author_id, 1, NULL::VARCHAR, NULL::BIGINT, author_name FROM author
  UNION ALL SELECT 'genre', genre_id, 1, NULL, NULL, genre_name FROM genre
  UNION ALL SELECT 'publisher', publisher_id, 1, NULL, NULL, publisher_name FROM publisher
  UNION ALL SELECT 'reader', reader_id, 1, NULL, NULL, reader_name FROM reader
  UNION ALL SELECT 'book', book_id, 1, NULL, NULL, title FROM book
  UNION ALL SELECT 'book', book_id, 2, 'genre', genre_id, NULL FROM book
  UNION ALL SELECT 'book', book_id, 3, 'publisher', publisher_id, NULL FROM book
  UNION ALL SELECT 'book', book_id, 4, NULL, year_publication, NULL FROM book
  UNION ALL SELECT 'book', book_id, 5, NULL, available_numbers, NULL FROM book
  UNION ALL SELECT 'book_author', book_author_id, 1, 'book', book_id, NULL FROM book_author
  UNION ALL SELECT 'book_author', book_author_id, 2, 'author', author_id, NULL FROM book_author
  UNION ALL SELECT 'book_reader', book_reader_id, 1, 'book', book_id, NULL FROM book_reader
  UNION ALL SELECT 'book_reader', book_reader_id, 2, 'reader', reader_id, NULL FROM book_reader
  UNION ALL SELECT 'book_reader', book_reader_id, 3, NULL, NULL, borrow_date::TEXT FROM book_reader
  UNION ALL SELECT 'book_reader', book_reader_id, 4, NULL, NULL, return_date::TEXT FROM book_reader
),
positions AS (
  SELECT table_name, source_id,
         row_number() OVER (PARTITION BY table_name ORDER BY source_id) AS row_id
  FROM cells WHERE place = 1
),
literals AS (
  SELECT c.table_name, c.source_id, place, coalesce(
           if(parent IS NULL, number, p.row_id)::VARCHAR,
           '''' || replace(regexp_replace(text, '[\n\r]', ' ', 'g'), '''', '''''') || '''',
           'NULL'
         ) AS literal
  FROM cells c LEFT JOIN positions p ON p.table_name = parent AND p.source_id = number
)
SELECT table_name, row_id, source_id,
       '(' || string_agg(literal, ', ' ORDER BY place) || ')' AS row_text
FROM literals JOIN positions USING (table_name, source_id)
GROUP BY ALL
