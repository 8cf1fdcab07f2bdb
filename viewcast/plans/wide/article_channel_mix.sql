SELECT *, mobile_views / nullif(mobile_views + desktop_views, 0) AS mobile_share
FROM (
    SELECT parts[-3] AS host, array_to_string(parts[:-4], '_') AS title,
           sum(total_views) FILTER (parts[-2:] = ['all-access', 'all-agents']) AS all_views,
           sum(total_views) FILTER (parts[-2:] = ['desktop', 'all-agents']) AS desktop_views,
           sum(total_views) FILTER (parts[-2:] = ['mobile-web', 'all-agents']) AS mobile_views,
           sum(total_views) FILTER (parts[-1] = 'spider') AS spider_views
    FROM (SELECT string_split(page, '_') AS parts, total_views FROM wide_totals)
    WHERE len(parts) > 3
    GROUP BY ALL
)
