SELECT book_reader_id, title, reader_name, borrow_date, return_date
FROM book_reader JOIN book USING (book_id) JOIN reader USING (reader_id)
