SELECT page, language, CAST(count(cell) AS INT) AS n_days, sum(views) AS total_views, max(cell) AS peak_views,
       first(ds ORDER BY cell DESC, ds) FILTER (cell IS NOT NULL) AS peak_ds
FROM wide_cells
GROUP BY row_id, page, language
