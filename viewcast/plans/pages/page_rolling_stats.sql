SELECT page, ds, t, y,
       CASE WHEN t >= 21 THEN avg(y) OVER (PARTITION BY page ORDER BY t ROWS 21 PRECEDING) END AS rolling_mean,
       CASE WHEN t >= 11 THEN stddev_samp(y) OVER (PARTITION BY page ORDER BY t ROWS 11 PRECEDING) END AS rolling_std
FROM filled_days
