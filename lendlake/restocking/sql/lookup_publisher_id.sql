SELECT *, (SELECT min(publisher_id) FROM publisher p WHERE p.publisher_name = line.publisher_name)
            AS publisher_id
FROM new_book line
