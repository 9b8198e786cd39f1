SELECT * FROM new_book ANTI JOIN book USING (title, year_publication)
