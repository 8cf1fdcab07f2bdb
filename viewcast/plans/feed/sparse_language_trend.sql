SELECT *,
       CASE WHEN t >= 21 THEN avg(mean_views) OVER (PARTITION BY language ORDER BY t ROWS 21 PRECEDING)
       END AS rolling_mean
FROM (
    SELECT language, ds, t, n_pages, coalesce(views, 0) / n_pages AS mean_views
    FROM (SELECT *, unnest((SELECT list(ds) FROM calendar)) AS ds FROM listed_languages JOIN reported USING (language))
    JOIN calendar USING (ds)
    LEFT JOIN listed_views USING (language, ds)
)
