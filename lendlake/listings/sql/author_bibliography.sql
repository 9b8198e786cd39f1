SELECT author_id, author_name, book_id, title
FROM book_author JOIN author USING (author_id) JOIN book USING (book_id)
