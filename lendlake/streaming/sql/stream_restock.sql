SELECT book_id,
       (b.available_numbers + if(count(line.title) > 0, sum(amount), 0))::BIGINT
         AS available_numbers,
       count(line.title) AS lines_applied
FROM book b LEFT JOIN new_book line USING (title, year_publication)
GROUP BY book_id, b.available_numbers
