SELECT page, list(views ORDER BY t) AS views, CAST(count(*) - count(cell) AS INT) AS n_filled
FROM wide_cells
GROUP BY row_id, page
