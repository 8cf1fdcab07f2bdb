WITH slots AS (
    SELECT language, CAST(slot // 24 + 1 AS INT) AS weekday, CAST(slot % 24 AS INT) AS hour
    FROM (SELECT language, unnest(range(168)) AS slot FROM (SELECT DISTINCT language FROM records))
)
SELECT language, weekday, hour, CAST(coalesce(sum(views), 0) AS BIGINT) AS views, count(DISTINCT page) AS n_pages,
       coalesce(sum(views), 0) / nullif(sum(sum(views)) OVER (PARTITION BY language), 0) AS share
FROM slots
LEFT JOIN (SELECT *, isodow(viewed_at) AS weekday, hour(viewed_at) AS hour FROM records) USING (language, weekday, hour)
GROUP BY language, weekday, hour
