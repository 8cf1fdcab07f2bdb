WITH moves AS (
    SELECT language, ds, page, views - lag(views) OVER (PARTITION BY page ORDER BY t) AS page_change
    FROM merged_cells
    JOIN reported USING (language)
),
jumps AS (
    SELECT language, ds, sum(page_change) AS language_change
    FROM moves
    GROUP BY language, ds
    HAVING language_change != 0
    QUALIFY row_number() OVER (PARTITION BY language ORDER BY abs(language_change) DESC, ds) <= 10
)
SELECT language, ds,
       CAST(row_number() OVER (PARTITION BY language, ds ORDER BY abs(page_change) DESC, page) AS INT) AS rank,
       page, page_change, language_change, page_change / language_change AS share
FROM moves
JOIN jumps USING (language, ds)
WHERE page_change * language_change > 0
QUALIFY rank <= 5
