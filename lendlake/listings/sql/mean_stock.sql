SELECT avg(available_numbers) AS mean_stock FROM book
