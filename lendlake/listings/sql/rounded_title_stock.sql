SELECT title, round(avg(available_numbers)) AS mean_stock FROM book GROUP BY title
