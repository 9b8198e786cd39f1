SELECT if(return_date < DATE '2024-01-01', strftime(return_date, '%Y-%m'), 'live') AS destination,
       count(*) AS loans, min(book_reader_id) AS first_id, max(book_reader_id) AS last_id
FROM book_reader
GROUP BY destination
