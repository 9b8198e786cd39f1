SELECT book_reader_id, book_id, title, reader_id, reader_name, borrow_date,
       (DATE '2024-12-31' - borrow_date + 1)::INT AS days_out
FROM book_reader LEFT JOIN book USING (book_id) LEFT JOIN reader USING (reader_id)
WHERE return_date IS NULL AND days_out > 14
