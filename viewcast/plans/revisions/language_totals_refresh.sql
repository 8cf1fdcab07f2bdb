SELECT coalesce(nullif(regexp_extract(page, '(?s)([a-z][a-z]).pedia.example', 1), ''), 'no_lang') AS language, ds,
       CAST(sum(old) AS BIGINT) AS old_views, CAST(sum(new) AS BIGINT) AS new_views,
       count(*) FILTER (old != new) AS n_changed
FROM (
    SELECT page, ds, coalesce(stored.views, 0) AS old,
           coalesce(CASE WHEN revision_id IS NULL THEN stored.views ELSE winner.views END, 0) AS new
    FROM daily_counts AS stored
    FULL JOIN winning_revisions AS winner USING (page, ds)
)
GROUP BY ALL
