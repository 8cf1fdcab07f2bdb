SELECT 'page' AS column_name, 0 AS position, 'string' AS data_type, count(page) AS n_values,
       count(DISTINCT page) AS n_distinct, NULL AS min_value, NULL AS max_value, NULL AS mean_value, NULL AS std_value
FROM traffic_wide
UNION ALL
SELECT column_name, position, 'double', count(cell), count(DISTINCT cell),
       min(cell), max(cell), avg(cell), stddev_samp(cell)
FROM wide_columns
LEFT JOIN wide_cells ON t = position - 1
WHERE position > 0
GROUP BY column_name, position
