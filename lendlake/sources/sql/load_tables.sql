WITH counted (table_name, column_name, row_count, filled, distinct_count) AS (
  SELECT 'author', 'author_id',
    count(*), count(author_id), count(DISTINCT author_id) FROM author
  UNION ALL SELECT 'author', 'author_name',
    count(*), count(author_name), count(DISTINCT author_name) FROM author
  UNION ALL SELECT 'genre', 'genre_id',
    count(*), count(genre_id), count(DISTINCT genre_id) FROM genre
  UNION ALL SELECT 'genre', 'genre_name',
    count(*), count(genre_name), count(DISTINCT genre_name) FROM genre
  UNION ALL SELECT 'publisher', 'publisher_id',
    count(*), count(publisher_id), count(DISTINCT publisher_id) FROM publisher
  UNION ALL SELECT 'publisher', 'publisher_name',
    count(*), count(publisher_name), count(DISTINCT publisher_name) FROM publisher
  UNION ALL SELECT 'reader', 'reader_id',
    count(*), count(reader_id), count(DISTINCT reader_id) FROM reader
  UNION ALL SELECT 'reader', 'reader_name',
    count(*), count(reader_name), count(DISTINCT reader_name) FROM reader
  UNION ALL SELECT 'book', 'book_id',
    count(*), count(book_id), count(DISTINCT book_id) FROM book
  UNION ALL SELECT 'book', 'title',
    count(*), count(title), count(DISTINCT title) FROM book
  UNION ALL SELECT 'book', 'genre_id',
    count(*), count(genre_id), count(DISTINCT genre_id) FROM book
  UNION ALL SELECT 'book', 'publisher_id',
    count(*), count(publisher_id), count(DISTINCT publisher_id) FROM book
  UNION ALL SELECT 'book', 'year_publication',
    count(*), count(year_publication), count(DISTINCT year_publication) FROM book
  UNION ALL SELECT 'book', 'available_numbers',
    count(*), count(available_numbers), count(DISTINCT available_numbers) FROM book
  UNION ALL SELECT 'book_author', 'book_author_id',
    count(*), count(book_author_id), count(DISTINCT book_author_id) FROM book_author
  UNION ALL SELECT 'book_author', 'book_id',
    count(*), count(book_id), count(DISTINCT book_id) FROM book_author
  UNION ALL SELECT 'book_author', 'author_id',
    count(*), count(author_id), count(DISTINCT author_id) FROM book_author
  UNION ALL SELECT 'book_reader', 'book_reader_id',
    count(*), count(book_reader_id), count(DISTINCT book_reader_id) FROM book_reader
  UNION ALL SELECT 'book_reader', 'book_id',
    count(*), count(book_id), count(DISTINCT book_id) FROM book_reader
  UNION ALL SELECT 'book_reader', 'reader_id',
    count(*), count(reader_id), count(DISTINCT reader_id) FROM book_reader
  UNION ALL SELECT 'book_reader', 'borrow_date',
    count(*), count(borrow_date), count(DISTINCT borrow_date) FROM book_reader
  UNION ALL SELECT 'book_reader', 'return_date',
    count(*), count(return_date), count(DISTINCT return_date) FROM book_reader
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, distinct_count
FROM counted
