WITH long_loans AS (
  SELECT b.title, r.reader_name, (l.return_date - l.borrow_date + 1)::DOUBLE AS days
  FROM book_reader l, book b, reader r
  WHERE b.book_id = l.book_id AND r.reader_id = l.reader_id AND days > 14
),
stockouts AS (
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
restocked AS (
  WITH publisher_ids AS (
    SELECT publisher_name, min(publisher_id) AS publisher_id FROM publisher GROUP BY ALL
  )
  SELECT book_id, title, genre_id, publisher_id, year_publication,
         available_numbers + if(is_match, delivered, 0) AS available_numbers
  FROM book
  LEFT JOIN (
    SELECT title, year_publication, sum(amount)::BIGINT AS delivered, true AS is_match
    FROM new_book GROUP BY ALL
  ) USING (title, year_publication)
  UNION ALL
  SELECT (SELECT coalesce(max(book_id), 0) FROM book) + row_number() OVER (
           ORDER BY title NULLS FIRST, publisher_name NULLS FIRST, year_publication NULLS FIRST,
                    amount NULLS FIRST
         ) AS book_id,
         title, NULL::BIGINT AS genre_id, publisher_id, year_publication,
         amount AS available_numbers
  FROM new_book ANTI JOIN book USING (title, year_publication)
  JOIN publisher_ids USING (publisher_name)
),
compared AS (
  SELECT available_numbers > round(avg(available_numbers) OVER ()) AS is_above
  FROM restocked JOIN genre USING (genre_id) JOIN publisher USING (publisher_id)
),
tasks (task_no, task_name, row_count, total) AS (
  SELECT 1, 'long_loans', count(*), sum(days::BIGINT) FROM long_loans
  UNION ALL
  SELECT 2, 'author_stockouts', count(*), sum(try_cast(out_of_stock AS BIGINT)) FROM stockouts
  UNION ALL SELECT 3, 'most_borrowed', count(*), sum(loans) FROM most_borrowed
  UNION ALL SELECT 4, 'restock_add', count(*), sum(available_numbers) FROM restocked
  UNION ALL SELECT 5, 'stock_vs_mean', count(*), count(*) FILTER (is_above) FROM compared
)
SELECT task_no, task_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM tasks
