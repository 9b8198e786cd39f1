WITH lines AS (
  SELECT dump_id, line_no, regexp_replace(line_text, '^[\s\x{FEFF}]+|\s+$', '', 'g') AS line,
         nullif(regexp_extract(line, '(?i)^INSERT\s+INTO\s+\w+\s*\([^()]*\)\s*VALUES$'), '')
           AS own_header,
         regexp_extract(line, '(?i)^DROP\s+TABLE\s+IF\s+EXISTS\s+(\w+)\s*;$', 1) AS dropped
  FROM dump_line
),
governed AS (
  SELECT dump_id, line_no, line,
         last_value(own_header IGNORE NULLS) OVER (PARTITION BY dump_id ORDER BY line_no) AS header,
         regexp_extract(header, '(\w+)\s*\(', 1) AS table_name
  FROM lines
  QUALIFY starts_with(line, '(') AND header IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY dump_id, table_name ORDER BY line_no) AS row_id,
         regexp_extract_all(regexp_extract(header, '\(.*\)'), '\w+') AS names,
         $$[+-]?\d+|(?i:NULL)|'(?:[^']|'')*'|"(?:[^"]|"")*"$$ AS pattern,
         regexp_extract_all(line, pattern) AS literals,
         regexp_full_match(
           line, '\(\s*(' || pattern || ')(\s*,\s*(' || pattern || '))*\s*\)\s*[,;]'
         ) AS is_whole
  FROM governed g
  WHERE NOT EXISTS (
    FROM lines l WHERE l.dump_id = g.dump_id AND l.dropped = g.table_name AND l.line_no > g.line_no
  )
),
cells AS (
  SELECT dump_id, table_name, row_id, unnest(names) AS column_name, unnest(literals) AS literal
  FROM numbered
  WHERE is_whole AND len(names) = len(literals)
),
loaded AS (
  SELECT * EXCLUDE (literal), CASE
    WHEN literal[1] IN ('''', '"') THEN replace(literal[2:-2], repeat(literal[1], 2), literal[1])
    WHEN upper(literal) <> 'NULL' THEN literal
  END AS value_text
  FROM cells
),
records AS (
  SELECT dump_id, table_name, row_id, map(list(column_name), list(value_text)) AS field
  FROM loaded GROUP BY ALL
)
SELECT b.dump_id, b.row_id AS book_id, g.field['genre_name'] AS genre_name,
       b.field['title'] AS title, p.field['publisher_name'] AS publisher_name,
       try_cast(b.field['year_publication'] AS INT) AS year_publication
FROM records b
JOIN records g ON g.dump_id = b.dump_id AND g.row_id = try_cast(b.field['genre_id'] AS BIGINT)
JOIN records p ON p.dump_id = b.dump_id AND p.row_id = try_cast(b.field['publisher_id'] AS BIGINT)
WHERE b.table_name = 'book' AND g.table_name = 'genre' AND p.table_name = 'publisher'
  AND genre_name IN ('Сыскная проза', 'Семейная сага') AND year_publication > 2016
