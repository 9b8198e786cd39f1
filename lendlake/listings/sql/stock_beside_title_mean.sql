SELECT book_id, title, available_numbers,
       avg(available_numbers) OVER (PARTITION BY title) AS title_mean
FROM book
WHERE available_numbers > 0
