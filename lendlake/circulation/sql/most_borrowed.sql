WITH leaders AS (
  SELECT book_id, count(*) AS loans FROM book_reader WHERE book_id IS NOT NULL GROUP BY book_id
  QUALIFY rank() OVER (ORDER BY loans DESC) = 1
)
SELECT b.title, p.publisher_name, b.year_publication, l.loans
FROM leaders l, book b, publisher p
WHERE b.book_id = l.book_id AND p.publisher_id = b.publisher_id
ORDER BY b.title NULLS FIRST, p.publisher_name NULLS FIRST, b.year_publication DESC NULLS LAST
