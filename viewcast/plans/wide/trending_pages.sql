WITH weeks AS (
    SELECT language, page, CAST(date_trunc('week', ds) AS DATE) AS week_start, sum(views) AS views
    FROM merged_cells
    JOIN reported USING (language)
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT this.language, this.week_start,
       CAST(row_number() OVER (
           PARTITION BY this.language, this.week_start ORDER BY this.views / previous.views DESC, this.page
       ) AS INT) AS rank,
       this.page, this.views, previous.views AS previous_views, this.views / previous.views AS growth
FROM weeks AS this
JOIN weeks AS previous ON previous.page = this.page AND previous.week_start = this.week_start - 7
WHERE previous.views >= 100 AND this.views > previous.views
QUALIFY rank <= 5
