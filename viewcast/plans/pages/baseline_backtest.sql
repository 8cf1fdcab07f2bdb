WITH forecasts AS (
    SELECT page, y,
           CAST(lag(y) OVER in_time AS DOUBLE) AS previous_day,
           CAST(lag(y, 7) OVER in_time AS DOUBLE) AS previous_week,
           avg(y) OVER last_22 AS mean_22,
           median(y) OVER last_22 AS median_22
    FROM filled_days
    WINDOW in_time AS (PARTITION BY page ORDER BY t),
           last_22 AS (PARTITION BY page ORDER BY t ROWS BETWEEN 22 PRECEDING AND 1 PRECEDING)
    QUALIFY n_days >= 130 AND t >= n_days - 100
)
SELECT page, method, count(*) FILTER (y > 0) AS n_scored, avg(abs(forecast - y)) AS mae,
       sqrt(avg((forecast - y) ** 2)) AS rmse, avg(100 * abs(forecast - y) / nullif(y, 0)) AS mape,
       100 - mape AS accuracy
FROM forecasts UNPIVOT (forecast FOR method IN (previous_day, previous_week, mean_22, median_22))
GROUP BY page, method
