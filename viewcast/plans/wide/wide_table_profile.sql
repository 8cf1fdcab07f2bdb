SELECT 'string' AS data_type, CAST(1 AS BIGINT) AS n_columns, count(*) AS n_rows, count(*) - count(page) AS n_missing
FROM traffic_wide
UNION ALL
SELECT 'double', (SELECT count(*) FROM wide_days), count(DISTINCT row_id), count(*) - count(cell)
FROM wide_cells
