SELECT 'page' AS column_name, 0 AS position, count(*) AS n_rows, count(*) - count(page) AS n_null, 0 AS n_nan
FROM traffic_wide
UNION ALL
SELECT column_name, position, count(row_id), count(row_id) - count(cell), count(*) FILTER (isnan(cell))
FROM wide_columns
LEFT JOIN (SELECT row_id, generate_subscripts(raw, 1) AS position, unnest(raw) AS cell FROM wide_rows) USING (position)
WHERE position > 0
GROUP BY ALL
