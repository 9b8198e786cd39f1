SELECT * FROM book_reader
