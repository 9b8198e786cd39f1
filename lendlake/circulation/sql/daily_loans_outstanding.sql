WITH usable AS (FROM book_reader WHERE borrow_date <= coalesce(return_date, borrow_date)),
spans AS (SELECT borrow_date, return_date, count(*) AS loans FROM usable GROUP BY ALL),
calendar AS (
  SELECT unnest(generate_series(min(borrow_date), max(borrow_date), INTERVAL 1 DAY))::DATE
           AS calendar_day
  FROM usable
)
SELECT calendar_day,
       coalesce(sum(loans) FILTER (borrow_date = calendar_day), 0)::BIGINT AS borrowed,
       coalesce(sum(loans) FILTER (return_date = calendar_day), 0)::BIGINT AS returned,
       coalesce(sum(loans), 0)::BIGINT AS on_loan
FROM calendar
LEFT JOIN spans ON calendar_day BETWEEN borrow_date AND coalesce(return_date, DATE 'infinity')
GROUP BY calendar_day
