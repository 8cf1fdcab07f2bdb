SELECT page, ds, t, y, log_y, log_y - lag(log_y) OVER (PARTITION BY page ORDER BY t) AS log_diff,
       t >= n_days - 100 AS is_test
FROM (SELECT *, ln(nullif(y, 0)) AS log_y FROM filled_days)
