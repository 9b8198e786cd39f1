SELECT * FROM book
