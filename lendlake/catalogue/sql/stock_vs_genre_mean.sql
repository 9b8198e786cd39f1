SELECT book_id, genre_id, available_numbers,
       round(avg(available_numbers) OVER (PARTITION BY genre_id))::BIGINT AS genre_mean,
       available_numbers - genre_mean AS gap
FROM book JOIN genre USING (genre_id)
