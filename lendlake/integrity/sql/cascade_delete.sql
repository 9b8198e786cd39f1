WITH gone_author AS (
  SELECT author_id AS row_id, author_id IN (SELECT author_id FROM withdrawal) AS requested
  FROM author WHERE requested
),
gone_genre AS (
  SELECT genre_id AS row_id, genre_id IN (SELECT genre_id FROM withdrawal) AS requested
  FROM genre WHERE requested
),
gone_publisher AS (
  SELECT publisher_id AS row_id, publisher_id IN (SELECT publisher_id FROM withdrawal) AS requested
  FROM publisher WHERE requested
),
gone_reader AS (
  SELECT reader_id AS row_id, reader_id IN (SELECT reader_id FROM withdrawal) AS requested
  FROM reader WHERE requested
),
gone_book AS (
  SELECT book_id AS row_id, book_id IN (SELECT book_id FROM withdrawal) AS requested
  FROM book
  WHERE requested
     OR genre_id IN (SELECT row_id FROM gone_genre)
     OR publisher_id IN (SELECT row_id FROM gone_publisher)
)
SELECT 'book' AS table_name, row_id, coalesce(requested, false) AS requested FROM gone_book
UNION ALL SELECT 'author', * FROM gone_author
UNION ALL SELECT 'genre', * FROM gone_genre
UNION ALL SELECT 'publisher', * FROM gone_publisher
UNION ALL SELECT 'reader', * FROM gone_reader
UNION ALL
SELECT 'book_author', book_author_id, false FROM book_author
WHERE book_id IN (SELECT row_id FROM gone_book) OR author_id IN (SELECT row_id FROM gone_author)
UNION ALL
SELECT 'book_reader', book_reader_id, false FROM book_reader
WHERE book_id IN (SELECT row_id FROM gone_book) OR reader_id IN (SELECT row_id FROM gone_reader)
