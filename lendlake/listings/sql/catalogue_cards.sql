SELECT title AS "Название", publisher_name AS "Издательство", year_publication AS "Год"
FROM book LEFT JOIN publisher USING (publisher_id)
