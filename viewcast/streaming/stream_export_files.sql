WITH cells AS (
    SELECT file_name, count(*) - count(views) AS n_null, sum(views) AS total_views FROM export_cells GROUP BY file_name
)
SELECT file_name, count(*) - count(reason) AS n_good, count(reason) AS n_bad,
       coalesce(max(n_null), 0) AS n_null, coalesce(max(total_views), 0) AS total_views
FROM export_verdicts
LEFT JOIN cells USING (file_name)
WHERE line_text != ''
GROUP BY file_name
