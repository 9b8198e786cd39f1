WITH usable AS (FROM book_reader WHERE borrow_date <= coalesce(return_date, borrow_date))
SELECT this.book_reader_id, reader_id, book_id, this.borrow_date, count(*) AS copies_held
FROM usable this JOIN usable held USING (reader_id, book_id)
WHERE (held.borrow_date, held.book_reader_id) < (this.borrow_date, this.book_reader_id)
  AND (held.return_date IS NULL OR held.return_date > this.borrow_date)
GROUP BY ALL
