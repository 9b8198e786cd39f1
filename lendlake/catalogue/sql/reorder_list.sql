SELECT book_id, title, publisher_id, count(*) AS recent_loans,
       row_number() OVER (PARTITION BY publisher_id ORDER BY count(*) DESC, book_id) AS priority
FROM book b JOIN book_reader USING (book_id)
WHERE available_numbers = 0 AND borrow_date >= DATE '2024-01-01'
  AND (SELECT coalesce(sum(amount), 0) FROM new_book line
       WHERE line.title = b.title AND line.year_publication = b.year_publication) <= 0
GROUP BY book_id, title, publisher_id
