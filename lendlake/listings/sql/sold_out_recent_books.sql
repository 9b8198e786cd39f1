SELECT * FROM book
WHERE available_numbers = 0 AND year_publication > 2016 AND year_publication < 2025
