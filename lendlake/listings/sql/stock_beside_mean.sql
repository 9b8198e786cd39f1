SELECT book_id, title, available_numbers, avg(available_numbers) OVER () AS mean_stock FROM book
