SELECT language,
       CAST(row_number() OVER (PARTITION BY language ORDER BY total_views DESC, page NULLS LAST) AS INT) AS rank,
       page, total_views
FROM wide_totals
JOIN reported USING (language)
QUALIFY rank <= 5
