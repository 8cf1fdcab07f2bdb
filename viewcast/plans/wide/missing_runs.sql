WITH missing AS (
    SELECT page, t, ds FROM wide_cells WHERE page IS NOT NULL GROUP BY ALL HAVING count(cell) = 0
)
SELECT page, min(ds) AS first_ds, max(ds) AS last_ds, CAST(count(*) AS INT) AS n_days,
       CASE WHEN count(*) = (SELECT count(*) FROM wide_days) THEN 'whole'
            WHEN min(t) = 0 THEN 'leading'
            WHEN max(t) = (SELECT max(t) FROM wide_days) THEN 'trailing'
            ELSE 'inner'
       END AS kind
FROM (SELECT *, t - row_number() OVER (PARTITION BY page ORDER BY t) AS run FROM missing)
GROUP BY page, run
