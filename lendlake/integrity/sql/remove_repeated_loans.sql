SELECT min(book_reader_id) AS book_reader_id, book_id, reader_id, borrow_date, return_date,
       count(*) AS entries
FROM book_reader l
GROUP BY book_id, reader_id, borrow_date, return_date,
         if(book_id IS NULL OR reader_id IS NULL OR borrow_date IS NULL, l.book_reader_id, NULL)
