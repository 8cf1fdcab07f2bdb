SELECT *,
       CASE WHEN count(value) OVER last_22 = 22 THEN avg(value) OVER last_22 END AS rolling_mean,
       CASE WHEN count(value) OVER last_12 = 12 THEN stddev_samp(value) OVER last_12 END AS rolling_std
FROM (
    SELECT language, 'level' AS transform, ds, t, y AS value FROM language_logs
    UNION ALL
    SELECT language, 'log_diff', ds, t, log_diff FROM language_logs WHERE t > 0
)
WHERE language IN ('en', 'es', 'zh')
WINDOW last_22 AS (PARTITION BY language, transform ORDER BY t ROWS 21 PRECEDING),
       last_12 AS (PARTITION BY language, transform ORDER BY t ROWS 11 PRECEDING)
