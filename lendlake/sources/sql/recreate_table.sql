SELECT * FROM book_author
