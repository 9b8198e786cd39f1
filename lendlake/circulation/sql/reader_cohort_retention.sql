WITH dated AS (
  SELECT reader_id, borrow_date,
         date_trunc('month', min(borrow_date) OVER (PARTITION BY reader_id))::DATE AS cohort_month
  FROM book_reader JOIN reader USING (reader_id)
  WHERE borrow_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT reader_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, borrow_date)::INT AS months_since,
       count(DISTINCT reader_id) AS active_readers, cohort_size,
       active_readers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
