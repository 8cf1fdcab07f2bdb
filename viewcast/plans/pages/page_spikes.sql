WITH sums AS (
    SELECT page, ds, t, y, sum(y) OVER last_22 AS sum_22,
           12 * sum(CAST(y AS HUGEINT) * y) OVER last_12 - sum(y) OVER last_12 * sum(y) OVER last_12 AS variance_132
    FROM filled_days
    WINDOW last_22 AS (PARTITION BY page ORDER BY t ROWS BETWEEN 22 PRECEDING AND 1 PRECEDING),
           last_12 AS (PARTITION BY page ORDER BY t ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT page, ds, y, sum_22 / 22 AS baseline, sqrt(variance_132 / 132) AS spread, (y - baseline) / spread AS score
FROM sums
-- score > 3, decided in whole numbers
WHERE t >= 22 AND variance_132 > 0 AND 22 * y > sum_22
  AND (22 * y - sum_22) * (22 * y - sum_22) * 132 > 9 * 22 * 22 * variance_132
