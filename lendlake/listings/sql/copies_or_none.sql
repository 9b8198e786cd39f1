SELECT title, available_numbers::VARCHAR AS copies FROM book WHERE available_numbers <> 0
UNION
SELECT title, 'нет' FROM book WHERE available_numbers = 0
