SELECT author_name FROM book_author JOIN author USING (author_id) GROUP BY author_name
