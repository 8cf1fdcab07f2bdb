WITH reported (language) AS (
    VALUES ('en'), ('fr'), ('zh'), ('de'), ('es'), ('ja'), ('ru'), ('no_lang')
),
-- The wide table: numbered rows, their cells (`views` is `cell` with 0 for missing) and common sums.
wide_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, page,
           coalesce(nullif(regexp_extract(page, '(?s)([a-z][a-z]).pedia.example', 1), ''), 'no_lang') AS language,
           coalesce(nullif(regexp_extract(page, '((all-access|desktop|mobile-web)_all-agents|all-access_spider)$'), ''),
                    'other') AS channel,
           list_value(*COLUMNS('^d[0-9]')) AS raw
    FROM traffic_wide
),
wide_columns AS (
    SELECT column_name, CAST(row_number() OVER (ORDER BY column_name != 'page', column_name) - 1 AS INT) AS position
    FROM (DESCRIBE traffic_wide)
),
wide_days AS (
    SELECT position - 1 AS t, CAST(strptime(column_name, 'd%Y_%m_%d') AS DATE) AS ds
    FROM wide_columns
    WHERE position > 0
),
wide_cells AS (
    SELECT row_id, page, language, channel, t, ds,
           nullif(cell, 'NaN') AS cell, coalesce(nullif(cell, 'NaN'), 0) AS views
    FROM (SELECT * EXCLUDE (raw), unnest(raw) AS cell, CAST(generate_subscripts(raw, 1) - 1 AS INT) AS t FROM wide_rows)
    JOIN wide_days USING (t)
),
wide_totals AS (
    SELECT row_id, page, language, sum(views) AS total_views FROM wide_cells GROUP BY ALL
),
merged_cells AS (
    SELECT page, language, t, ds, sum(views) AS views FROM wide_cells WHERE page IS NOT NULL GROUP BY ALL
),
language_means AS (
    SELECT language, t, ds, count(*) AS n_pages, sum(views) / count(*) AS y FROM wide_cells GROUP BY ALL
),
language_logs AS (
    SELECT *, log_y - lag(log_y) OVER (PARTITION BY language ORDER BY t) AS log_diff
    FROM (SELECT *, CASE WHEN y > 0 THEN ln(y) END AS log_y FROM language_means)
),
-- The watched pages: one count per day, every day of each page's span, and the winning corrections.
daily_counts AS (
    SELECT page, ds, max(views) AS views FROM page_daily GROUP BY ALL
),
filled_days AS (
    SELECT span.page, first_ds + t AS ds, t, n_days, views, greatest(views, 0) AS y
    FROM (
        SELECT page, first_ds, n_days, CAST(unnest(range(n_days)) AS INT) AS t
        FROM (SELECT page, min(ds) AS first_ds, max(ds) - min(ds) + 1 AS n_days FROM page_daily GROUP BY page)
    ) AS span
    LEFT JOIN daily_counts ON span.page = daily_counts.page AND first_ds + t = daily_counts.ds
),
winning_revisions AS (
    SELECT * FROM view_revisions
    QUALIFY row_number() OVER (PARTITION BY page, ds ORDER BY revised_at DESC, revision_id DESC) = 1
),
-- The feed: complete records, each once, and the catalog with each language's number of pages.
records AS (
    SELECT DISTINCT *, CAST(viewed_at AS DATE) AS ds,
           coalesce(nullif(regexp_extract(page, '(?s)([a-z][a-z]).pedia.example', 1), ''), 'no_lang') AS language
    FROM view_log
    WHERE page IS NOT NULL AND viewed_at IS NOT NULL AND views IS NOT NULL
),
record_days AS (
    SELECT page, language, ds, CAST(sum(views) AS BIGINT) AS views, count(*) AS n_records FROM records GROUP BY ALL
),
listed_languages AS (
    SELECT coalesce(nullif(regexp_extract(page, '(?s)([a-z][a-z]).pedia.example', 1), ''), 'no_lang') AS language,
           count(*) AS n_pages
    FROM page_catalog
    GROUP BY ALL
),
listed_views AS (
    SELECT language, ds, CAST(sum(views) AS BIGINT) AS views
    FROM record_days
    JOIN page_catalog USING (page)
    GROUP BY ALL
),
calendar AS (
    SELECT ds, CAST(row_number() OVER (ORDER BY ds) - 1 AS INT) AS t FROM calendar_days
),
listed_days AS (
    SELECT page, ds, t, views
    FROM (SELECT page, unnest((SELECT list(ds) FROM calendar)) AS ds FROM page_catalog)
    JOIN calendar USING (ds)
    LEFT JOIN record_days USING (page, ds)
),
-- The CSV export: the header's days, every data line with its verdict, and the cells of the good lines.
export_days AS (
    SELECT CAST(generate_subscripts(names, 1) - 1 AS INT) AS t, CAST(unnest(names) AS DATE) AS ds
    FROM (SELECT string_split(mode(line_text), ',')[2:] AS names FROM export_lines WHERE line_no = 1)
),
export_fields AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN line_text != '' AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))+')
                THEN [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                      FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]
           END AS fields
    FROM export_lines
    WHERE line_no > 1
),
export_verdicts AS (
    SELECT *, fields[1] AS page,
           CASE WHEN line_text = '' THEN 'empty_line'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) - 1 < (SELECT count(*) FROM export_days) THEN 'too_few_fields'
                WHEN len(fields) - 1 > (SELECT count(*) FROM export_days) THEN 'too_many_fields'
                WHEN bad_t IS NOT NULL THEN 'not_a_number'
           END AS reason
    FROM (
        SELECT *, list_position([regexp_full_match(f, '-?[0-9]+([.][0-9]+)?') FOR f IN fields[2:]], false) - 1 AS bad_t
        FROM export_fields
    )
),
export_cells AS (
    SELECT file_name, line_no, page, t, ds, CAST(field AS DOUBLE) AS views
    FROM (
        SELECT file_name, line_no, page, unnest(fields[2:]) AS field,
               CAST(generate_subscripts(fields[2:], 1) - 1 AS INT) AS t
        FROM export_verdicts
        WHERE reason IS NULL
    )
    JOIN export_days USING (t)
)
