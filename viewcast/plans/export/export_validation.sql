SELECT file_name, line_no, verdict AS reason, CAST(len(fields) AS INT) AS n_fields, ds AS bad_ds
FROM (
    SELECT *, CASE WHEN reason IS NOT NULL THEN reason
                   WHEN page IS NULL THEN 'missing_page'
                   WHEN count(*) OVER (PARTITION BY page, reason) > 1 THEN 'repeated_page'
              END AS verdict
    FROM export_verdicts
)
LEFT JOIN export_days ON t = bad_t AND verdict = 'not_a_number'
WHERE verdict IS NOT NULL
