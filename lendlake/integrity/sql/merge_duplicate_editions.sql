WITH cleaned AS (
  SELECT *, nullif(trim(
    regexp_replace(lower(nfc_normalize(title)), '[\pZ\t-\r\x85]+', ' ', 'g')
  ), '') AS clean
  FROM book
),
mapped AS (
  SELECT *, if(clean IS NULL OR publisher_id IS NULL OR year_publication IS NULL, book_id,
               min(book_id) OVER (PARTITION BY clean, publisher_id, year_publication)) AS survivor
  FROM cleaned
)
SELECT survivor AS book_id, first(title ORDER BY m.book_id) AS title, count(*) AS merged_books,
       sum(available_numbers)::BIGINT AS available_numbers,
       (SELECT count(*) FROM book_reader JOIN mapped x USING (book_id)
        WHERE x.survivor = m.survivor) AS loans,
       (SELECT count(DISTINCT author_id) FROM book_author JOIN mapped x USING (book_id)
        WHERE x.survivor = m.survivor) AS authors
FROM mapped m
GROUP BY survivor
