WITH books AS (FROM book LEFT JOIN publisher USING (publisher_id)),
judged AS (
  SELECT *, CASE
    WHEN EXISTS (
      FROM books b WHERE b.title = line.title AND b.year_publication = line.year_publication
        AND b.publisher_name = line.publisher_name
    ) THEN 'same_edition'
    WHEN EXISTS (
      FROM books b WHERE b.title = line.title AND b.year_publication = line.year_publication
    ) THEN 'other_publisher'
    WHEN publisher_name IN (SELECT publisher_name FROM publisher) THEN 'inserted'
    ELSE 'rejected'
  END AS outcome
  FROM new_book line
)
SELECT publisher_name, outcome, count(*) AS line_count, coalesce(sum(amount), 0)::BIGINT AS copies
FROM judged
GROUP BY ALL
