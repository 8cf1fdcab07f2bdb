WITH ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY language, t ORDER BY views DESC, page) AS INT) AS rank
    FROM merged_cells
    JOIN reported USING (language)
    WHERE views > 0
)
SELECT today.language, today.ds, today.rank, today.page, today.views, yesterday.rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.page = today.page AND yesterday.t = today.t - 1
WHERE today.rank <= 5
