WITH RECURSIVE links AS (
  SELECT DISTINCT book_id, author_id
  FROM book_author JOIN book USING (book_id) JOIN author USING (author_id)
),
edges AS (
  SELECT DISTINCT a.author_id, b.author_id AS coauthor_id
  FROM links a JOIN links b USING (book_id) WHERE a.author_id <> b.author_id
),
origin AS (
  SELECT author_id FROM author LEFT JOIN edges USING (author_id)
  GROUP BY author_id ORDER BY count(coauthor_id) DESC, author_id LIMIT 1
),
reached (author_id, distance) USING KEY (author_id) AS (
  SELECT author_id, 0 FROM origin
  UNION ALL
  SELECT DISTINCT coauthor_id, distance + 1
  FROM reached JOIN edges USING (author_id)
  WHERE coauthor_id NOT IN (SELECT author_id FROM recurring.reached)
)
SELECT author_id, (FROM origin) AS source_id, distance
FROM author LEFT JOIN reached USING (author_id)
