SELECT book.*, genre_name, publisher_name FROM book NATURAL JOIN genre NATURAL JOIN publisher
