SELECT book_reader_id, (return_date - borrow_date + 1)::DOUBLE AS days FROM book_reader
