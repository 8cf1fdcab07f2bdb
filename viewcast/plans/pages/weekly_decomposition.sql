WITH trended AS (
    SELECT page, ds, isodow(ds) AS weekday, ln(1 + y) AS x,
           CASE WHEN t BETWEEN 3 AND n_days - 4
                THEN avg(ln(1 + y)) OVER (PARTITION BY page ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
           END AS trend
    FROM filled_days
    QUALIFY n_days >= 14 AND min(y) OVER (PARTITION BY page) < max(y) OVER (PARTITION BY page)
),
pattern AS (
    SELECT page, weekday, avg(x - trend) - avg(avg(x - trend)) OVER (PARTITION BY page) AS seasonal
    FROM trended
    GROUP BY page, weekday
)
SELECT page, ds, x, trend, seasonal, x - trend - seasonal AS remainder
FROM trended
JOIN pattern USING (page, weekday)
