WITH long_loans AS (
  SELECT b.title, r.reader_name, (l.return_date - l.borrow_date + 1)::DOUBLE AS days
  FROM book_reader l, book b, reader r
  WHERE b.book_id = l.book_id AND r.reader_id = l.reader_id AND days > 14
),
author_stockouts AS (
  WITH credited AS (
    SELECT a.author_name, b.available_numbers AS stock
    FROM book_author link, author a, book b
    WHERE a.author_id = link.author_id AND b.book_id = link.book_id
  ),
  per_name AS (
    SELECT author_name, count(*) FILTER (stock = 0) AS sold_out, max(stock) AS most
    FROM credited GROUP BY ALL
  )
  SELECT author_name, if(sold_out > 0, sold_out::VARCHAR, 'нет') AS out_of_stock
  FROM per_name
  WHERE sold_out > 0
     OR (most > 0 AND author_name NOT IN (SELECT author_name FROM per_name WHERE sold_out > 0))
),
most_borrowed AS (
  WITH leaders AS (
    SELECT book_id, count(*) AS loans FROM book_reader WHERE book_id IS NOT NULL GROUP BY book_id
    QUALIFY rank() OVER (ORDER BY loans DESC) = 1
  )
  SELECT b.title, p.publisher_name, b.year_publication, l.loans
  FROM leaders l, book b, publisher p
  WHERE b.book_id = l.book_id AND p.publisher_id = b.publisher_id
),
catalogue_after AS (
  WITH publisher_ids AS (
    SELECT publisher_name, min(publisher_id) AS publisher_id FROM publisher GROUP BY ALL
  ),
  new_titles AS (
    SELECT title FROM new_book line
    WHERE NOT EXISTS (
      FROM book b, publisher p
      WHERE p.publisher_id = b.publisher_id AND b.title = line.title
        AND p.publisher_name IS NOT DISTINCT FROM line.publisher_name
        AND b.year_publication IS NOT DISTINCT FROM line.year_publication
    )
  )
  SELECT book.* REPLACE (if(line.title IS NULL, available_numbers, amount) AS available_numbers)
  FROM book
  LEFT JOIN (
    FROM new_book ANTI JOIN new_titles USING (title)
    QUALIFY row_number() OVER (
      PARTITION BY title
      ORDER BY publisher_name DESC NULLS LAST, year_publication DESC NULLS LAST,
               amount DESC NULLS LAST
    ) = 1
  ) line ON line.title = book.title
  UNION ALL
  SELECT (SELECT coalesce(max(book_id), 0) FROM book) + row_number() OVER (
           ORDER BY title NULLS FIRST, publisher_name NULLS FIRST, year_publication NULLS FIRST,
                    amount NULLS FIRST
         ) AS book_id,
         title, NULL::BIGINT AS genre_id, publisher_id, year_publication, amount AS available_numbers
  FROM new_book SEMI JOIN new_titles USING (title)
  JOIN publisher_ids USING (publisher_name)
),
stock_by_title AS (
  WITH gaps AS (
    SELECT *, available_numbers - round(avg(available_numbers) OVER ()) AS gap FROM catalogue_after
  ),
  averaged AS (
    SELECT title, genre_name, publisher_name, gap,
           sum(abs(gap)) OVER side / count(*) OVER side AS mean_gap
    FROM gaps JOIN genre USING (genre_id) JOIN publisher USING (publisher_id)
    WHERE gap IS NOT NULL
    WINDOW side AS (PARTITION BY title, sign(gap))
  )
  SELECT DISTINCT title, genre_name, publisher_name,
         if(gap = 0, 'равно среднему', if(gap > 0, 'больше на ', 'меньше на ') || mean_gap)
           AS deviation
  FROM averaged
),
lines AS (
  SELECT 'long_loans' AS section, *,
         row_number() OVER (ORDER BY title NULLS FIRST, days DESC, reader_name NULLS FIRST) AS line_no
  FROM long_loans
  UNION ALL BY NAME
  SELECT 'author_stockouts' AS section, *,
         row_number() OVER (ORDER BY author_name NULLS FIRST) AS line_no
  FROM author_stockouts
  UNION ALL BY NAME
  SELECT 'most_borrowed' AS section, *, row_number() OVER (
           ORDER BY title NULLS FIRST, publisher_name NULLS FIRST, year_publication DESC NULLS LAST
         ) AS line_no
  FROM most_borrowed
  UNION ALL BY NAME
  SELECT 'catalogue_before' AS section, *, row_number() OVER (ORDER BY book_id) AS line_no FROM book
  UNION ALL BY NAME
  SELECT 'catalogue_after' AS section, *, row_number() OVER (ORDER BY book_id) AS line_no
  FROM catalogue_after
  UNION ALL BY NAME
  SELECT 'stock_vs_mean_by_title' AS section, *, row_number() OVER (
           ORDER BY title NULLS FIRST, genre_name NULLS FIRST, publisher_name NULLS FIRST, deviation
         ) AS line_no
  FROM stock_by_title
)
SELECT section, line_no, book_id, title, reader_name, days, author_name, out_of_stock, genre_id,
       genre_name, publisher_id, publisher_name, year_publication, loans, available_numbers, deviation
FROM lines
