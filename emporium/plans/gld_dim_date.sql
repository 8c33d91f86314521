-- gld_dim_date: one row per day of the default calendar, 2016-01-01 to
-- 2018-12-31, with ISO week and weekday and names padded to nine characters.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       d AS order_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       rpad(strftime(d, '%B'), 9, ' ') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week,
       rpad(strftime(d, '%A'), 9, ' ') AS day_name,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       isodow(d) IN (6, 7) AS is_weekend,
       CAST(year(d) AS VARCHAR) || '-' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
       strftime(d, '%Y-%m') AS year_month
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS spine
