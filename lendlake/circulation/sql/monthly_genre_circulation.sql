WITH monthly AS (
  SELECT genre_id, date_trunc('month', borrow_date)::DATE AS borrow_month, count(*) AS loans,
         count(DISTINCT reader_id) AS readers,
         count(*) FILTER (return_date - borrow_date + 1 > 14) AS long_loans
  FROM book_reader LEFT JOIN book USING (book_id)
  WHERE borrow_date IS NOT NULL
  GROUP BY ALL
)
SELECT this.*, this.loans - coalesce(previous.loans, 0) AS loans_change
FROM monthly this
LEFT JOIN monthly previous
  ON previous.genre_id IS NOT DISTINCT FROM this.genre_id
 AND previous.borrow_month + INTERVAL 1 MONTH = this.borrow_month
