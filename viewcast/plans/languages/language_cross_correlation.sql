WITH usable AS (
    SELECT language, avg(log_diff) AS drift, var_pop(log_diff) * count(log_diff) AS squares
    FROM language_logs
    JOIN reported USING (language)
    GROUP BY language
    HAVING min(y) > 0 AND min(y) < max(y)
),
centred AS (
    SELECT language, t, log_diff - drift AS z, squares FROM language_logs JOIN usable USING (language) WHERE t > 0
)
SELECT a.language AS language_a, b.language AS language_b, b.t - a.t AS lag,
       sum(a.z * b.z / nullif(sqrt(a.squares * b.squares), 0)) AS correlation
FROM centred AS a
JOIN centred AS b ON a.language < b.language AND b.t BETWEEN a.t - 7 AND a.t + 7
GROUP BY ALL
