SELECT book_id, count(*) AS loans, max(borrow_date) AS last_borrowed,
       loans = max(loans) OVER () AS is_top
FROM book_reader
WHERE book_id IS NOT NULL
GROUP BY book_id
