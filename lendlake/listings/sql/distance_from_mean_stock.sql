SELECT book_id, title, available_numbers,
       abs(available_numbers - round(avg(available_numbers) OVER ())::BIGINT) AS distance
FROM book
