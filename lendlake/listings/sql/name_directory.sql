SELECT author_name AS person_name, 'author' AS role FROM author
UNION
SELECT reader_name, 'reader' FROM reader
ORDER BY person_name NULLS FIRST, role
