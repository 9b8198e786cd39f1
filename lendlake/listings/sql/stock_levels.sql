SELECT book_id, title, available_numbers, CASE
  WHEN available_numbers >= 3 THEN 'ample'
  WHEN available_numbers > 0 THEN 'low'
  WHEN available_numbers = 0 THEN 'sold_out'
  ELSE 'recount'
END AS stock_level
FROM book
