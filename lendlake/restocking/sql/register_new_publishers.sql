SELECT * FROM publisher
UNION ALL
SELECT (SELECT coalesce(max(publisher_id), 0) FROM publisher)
         + row_number() OVER (ORDER BY publisher_name),
       publisher_name
FROM new_book ANTI JOIN publisher USING (publisher_name)
WHERE publisher_name IS NOT NULL
GROUP BY publisher_name
