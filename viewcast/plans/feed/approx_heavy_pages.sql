SELECT page, language, CAST(sum(views) AS BIGINT) AS estimated_views,
       CAST(sum(sum(views)) OVER (PARTITION BY language) AS BIGINT) AS language_views
FROM records
WHERE views > 0
GROUP BY page, language
QUALIFY estimated_views * 1000 >= language_views
