SELECT book_id, title, available_numbers, 'в наличии: ' || available_numbers AS caption FROM book
