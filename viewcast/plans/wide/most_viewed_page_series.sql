WITH winners AS (
    SELECT row_id
    FROM wide_cells
    JOIN reported USING (language)
    GROUP BY row_id, page, language
    QUALIFY row_number() OVER (
        PARTITION BY language ORDER BY sum(views) DESC, page NULLS LAST, list(views ORDER BY t) DESC
    ) = 1
)
SELECT language, ds, page, views, share
FROM (SELECT *, views / nullif(sum(views) OVER (PARTITION BY language, t), 0) AS share FROM wide_cells)
JOIN winners USING (row_id)
