SELECT title, year_publication FROM book UNION SELECT title, year_publication FROM new_book
