SELECT language, first(page ORDER BY total_views DESC, page NULLS LAST) AS page, max(total_views) AS total_views
FROM wide_totals
JOIN reported USING (language)
GROUP BY language
