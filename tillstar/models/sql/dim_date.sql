SELECT md5(strftime(day, '%Y-%m-%d')) AS date_key, day::DATE AS date,
       year(day) AS year, quarter(day) AS quarter, month(day) AS month,
       dayofmonth(day) AS day_of_month, dayofweek(day) + 1 AS day_of_week,
       dayname(day) AS day_name, monthname(day) AS month_name, dayofweek(day) IN (0, 6) AS is_weekend
FROM range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 DAY) AS days(day)
