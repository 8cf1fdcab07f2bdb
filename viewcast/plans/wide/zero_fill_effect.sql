SELECT language, ds, count(*) AS n_pages, count(cell) AS n_observed,
       avg(views) AS mean_filled, avg(cell) AS mean_observed
FROM wide_cells
JOIN reported USING (language)
GROUP BY ALL
