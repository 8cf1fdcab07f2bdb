SELECT CAST(3 - bit_count(grouping(language, channel, month)) AS INT) AS depth, language, channel, month,
       count(DISTINCT row_id) AS n_pages, sum(views) AS total_views, avg(views) AS mean_views
FROM (SELECT *, CAST(date_trunc('month', ds) AS DATE) AS month FROM wide_cells)
GROUP BY ROLLUP (language, channel, month)
HAVING n_pages > 0
