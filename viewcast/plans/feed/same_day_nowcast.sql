WITH moments AS (
    SELECT language, ds, CAST(hour AS INTEGER) AS hour, ds + to_hours(hour) AS cutoff
    FROM (SELECT DISTINCT language FROM records), calendar_days, range(1, 24) AS hours(hour)
),
sums AS (
    SELECT m.language, m.ds, m.hour,
           CAST(coalesce(sum(views) FILTER (age = 0 AND received_at < cutoff), 0) AS BIGINT) AS seen_views,
           CAST(coalesce(sum(views) FILTER (age = 0), 0) AS BIGINT) AS final_views,
           coalesce(sum(views) FILTER (age > 0 AND received_at < cutoff), 0) AS known,
           sum(views) FILTER (age > 0 AND received_at < r.ds + to_hours(m.hour)) AS early
    FROM (SELECT *, ds - CAST(age AS INTEGER) AS day FROM moments, range(23) AS ages(age)) AS m
    LEFT JOIN records AS r ON r.language = m.language AND r.ds = m.day
    GROUP BY ALL
)
SELECT language, ds, hour, seen_views, final_views,
       CASE WHEN early > 0 THEN CAST(seen_views AS DOUBLE) * known / early END AS nowcast,
       CASE WHEN final_views > 0 THEN 100 * abs(nowcast - final_views) / final_views END AS ape
FROM sums
