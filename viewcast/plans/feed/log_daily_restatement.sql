SELECT language, ds, CAST(coalesce(sum(views) FILTER (NOT is_late), 0) AS BIGINT) AS first_views,
       CAST(sum(views) AS BIGINT) AS final_views, count(*) FILTER (is_late) AS n_late, max(received_at) AS settled_at
FROM (SELECT *, received_at >= ds + 1 + TIME '06:00:00' AS is_late FROM records)
GROUP BY ALL
