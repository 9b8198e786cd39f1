SELECT title, count(title) AS editions FROM book GROUP BY title HAVING editions > 1
