SELECT b.book_id, available_numbers + count(book_reader_id) AS copies,
       available_numbers - count(book_reader_id) AS shelf_surplus
FROM book b LEFT JOIN book_reader l ON l.book_id = b.book_id AND l.return_date IS NULL
GROUP BY b.book_id, available_numbers
