SELECT page,
       CASE WHEN count(page_catalog.page) = 0 THEN 'unlisted'
            WHEN count(log_id) = 0 THEN 'silent'
            ELSE 'viewed'
       END AS state,
       count(log_id) AS n_records, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
       min(ds) AS first_ds, max(ds) AS last_ds,
       CAST(sum(CASE WHEN ds < created_on THEN views WHEN created_on IS NOT NULL THEN 0 END) AS BIGINT) AS early_views
FROM records
FULL JOIN page_catalog USING (page)
GROUP BY page
