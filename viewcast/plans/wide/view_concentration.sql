WITH ordered AS (
    SELECT language, total_views AS x,
           row_number() OVER descending AS place, sum(total_views) OVER descending AS reached,
           count(*) OVER whole AS n, sum(total_views) OVER whole AS total
    FROM wide_totals
    WINDOW whole AS (PARTITION BY language), descending AS (PARTITION BY language ORDER BY total_views DESC, row_id)
)
SELECT language, n AS n_pages, total AS total_views, median(x) AS median_views,
       sum(x / total) FILTER (total > 0 AND place <= ceil(n / 100)) AS top_share,
       min(place) FILTER (total > 0 AND reached >= total / 2) AS pages_for_half,
       sum((2 * (n - place + 1) - n - 1) * x / (n * total)) FILTER (total > 0) AS gini
FROM ordered
GROUP BY language, n, total
