SELECT book_id, title, available_numbers, count(book_reader_id) AS loans,
       max(borrow_date) AS last_borrowed
FROM book LEFT JOIN book_reader USING (book_id)
WHERE available_numbers > 0
GROUP BY ALL
HAVING count(*) FILTER (borrow_date >= DATE '2024-01-01') = 0
