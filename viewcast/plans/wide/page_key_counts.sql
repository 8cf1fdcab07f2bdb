SELECT page, count(*) AS n_rows, count(DISTINCT raw) AS n_versions
FROM wide_rows
GROUP BY page
