WITH known AS (
    SELECT * FROM daily_counts WHERE views >= 0
)
SELECT day.page, day.ds,
       coalesce(earlier.views + (later.views - earlier.views) * (day.ds - earlier.ds) / (later.ds - earlier.ds),
                earlier.views, later.views) AS views,
       CASE WHEN earlier.ds = day.ds THEN 'observed'
            WHEN earlier.ds < later.ds THEN 'interpolated'
            WHEN coalesce(earlier.ds, later.ds) IS NOT NULL THEN 'carried'
            ELSE 'unknown'
       END AS source
FROM filled_days AS day
ASOF LEFT JOIN known AS earlier ON day.page = earlier.page AND day.ds >= earlier.ds
ASOF LEFT JOIN known AS later ON day.page = later.page AND day.ds < later.ds
