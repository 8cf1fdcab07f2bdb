SELECT page, ds, t, coalesce(views, 0) AS views, listed_days.views IS NULL AS is_filled
FROM listed_days
