SELECT book_id, count(*) AS loans, count(return_date) AS returned FROM book_reader GROUP BY book_id
