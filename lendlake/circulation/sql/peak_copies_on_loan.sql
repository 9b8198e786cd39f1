WITH usable AS (FROM book_reader WHERE borrow_date <= coalesce(return_date, borrow_date)),
peaks AS (
  SELECT book_id, peak_day, count(*) AS copies
  FROM (SELECT DISTINCT book_id, borrow_date AS peak_day FROM usable) JOIN usable USING (book_id)
  WHERE peak_day BETWEEN borrow_date AND coalesce(return_date, peak_day)
  GROUP BY book_id, peak_day
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY copies DESC, peak_day) = 1
)
SELECT book_id, available_numbers, coalesce(copies, 0) AS peak_copies, peak_day
FROM book LEFT JOIN peaks USING (book_id)
