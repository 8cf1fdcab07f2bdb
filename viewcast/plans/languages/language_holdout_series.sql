SELECT language, ds, t, y, log_y, log_diff, t >= (SELECT count(*) FROM wide_days) - 100 AS is_test
FROM language_logs
WHERE language IN ('en', 'es', 'zh')
