WITH RECURSIVE links AS (
  SELECT DISTINCT book_id, author_id
  FROM book_author JOIN book USING (book_id) JOIN author USING (author_id)
),
edges AS (
  SELECT DISTINCT a.author_id, b.author_id AS coauthor_id
  FROM links a JOIN links b USING (book_id) WHERE a.author_id <> b.author_id
),
labels (author_id, group_id) USING KEY (author_id) AS (
  SELECT author_id, author_id FROM author
  UNION ALL
  SELECT e.coauthor_id, min(changed.group_id)
  FROM labels changed
  JOIN edges e USING (author_id)
  JOIN recurring.labels known ON known.author_id = e.coauthor_id
  WHERE changed.group_id < known.group_id
  GROUP BY e.coauthor_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
