SELECT book_id, title, year_publication, count(*) AS line_count, sum(amount)::BIGINT AS copies
FROM book JOIN new_book USING (title, year_publication)
GROUP BY ALL
