SELECT page, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_rows,
       max(ds) - min(ds) + 1 - count(DISTINCT ds) AS n_missing_days,
       count(DISTINCT ds) FILTER (copies > 1) AS n_repeated_days,
       count(*) - count(views) AS n_null,
       count(*) FILTER (views <= 0) AS n_non_positive,
       CASE WHEN n_missing_days + n_repeated_days + n_null > 0 THEN 'irregular'
            WHEN n_rows < 30 THEN 'too_short'
            WHEN n_non_positive > 0 THEN 'non_positive'
            WHEN min(views) = max(views) THEN 'constant'
            ELSE 'ok'
       END AS status
FROM (SELECT *, count(*) OVER (PARTITION BY page, ds) AS copies FROM page_daily)
GROUP BY page
