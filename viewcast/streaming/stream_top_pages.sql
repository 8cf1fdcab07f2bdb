SELECT language, month,
       CAST(row_number() OVER (PARTITION BY language, month ORDER BY sum(views) DESC, page) AS INT) AS rank,
       page, CAST(sum(views) AS BIGINT) AS total_views
FROM (SELECT *, CAST(date_trunc('month', ds) AS DATE) AS month FROM records)
JOIN reported USING (language)
GROUP BY language, month, page
QUALIFY rank <= 5
