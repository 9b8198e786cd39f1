SELECT max(loans) AS loans
FROM (SELECT count(*) AS loans FROM book_reader WHERE book_id IS NOT NULL GROUP BY book_id)
