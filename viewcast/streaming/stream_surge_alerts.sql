SELECT day.page, day.ds, day.views, sum(earlier.views) / 22 AS baseline
FROM record_days AS day
JOIN record_days AS earlier ON earlier.page = day.page AND earlier.ds BETWEEN day.ds - 22 AND day.ds - 1
WHERE day.views >= 100
GROUP BY day.page, day.ds, day.views
HAVING sum(earlier.views) > 0 AND 22 * day.views > 5 * sum(earlier.views)
