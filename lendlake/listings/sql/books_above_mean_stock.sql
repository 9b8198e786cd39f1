SELECT book_id, title, available_numbers FROM book
WHERE available_numbers > (SELECT avg(available_numbers) FROM book)
