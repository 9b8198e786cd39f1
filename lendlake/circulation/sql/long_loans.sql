SELECT b.title, r.reader_name, (l.return_date - l.borrow_date + 1)::DOUBLE AS days
FROM book_reader l, book b, reader r
WHERE b.book_id = l.book_id AND r.reader_id = l.reader_id AND days > 14
ORDER BY b.title NULLS FIRST, days DESC, r.reader_name NULLS FIRST
