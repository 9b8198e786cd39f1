SELECT title, publisher_name, year_publication, amount FROM new_book
