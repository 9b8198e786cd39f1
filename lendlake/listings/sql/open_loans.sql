SELECT * EXCLUDE (return_date) FROM book_reader
WHERE borrow_date IS NOT NULL AND return_date IS NULL
