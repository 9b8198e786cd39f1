SELECT * FROM book WHERE available_numbers = (SELECT max(available_numbers) FROM book)
