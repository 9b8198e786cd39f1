WITH new_titles AS (
  SELECT title FROM new_book line
  WHERE NOT EXISTS (
    FROM book b, publisher p
    WHERE p.publisher_id = b.publisher_id AND b.title = line.title
      AND p.publisher_name IS NOT DISTINCT FROM line.publisher_name
      AND b.year_publication IS NOT DISTINCT FROM line.year_publication
  )
)
SELECT DISTINCT * FROM new_book ANTI JOIN new_titles USING (title)
