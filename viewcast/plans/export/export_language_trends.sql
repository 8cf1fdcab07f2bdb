SELECT language, ds, lang_name AS label, t, count(*) AS n_pages, avg(coalesce(views, 0)) AS mean_views
FROM (
    SELECT *, coalesce(nullif(regexp_extract(page, '(?s)([a-z][a-z]).pedia.example', 1), ''), 'no_lang') AS language
    FROM export_cells
)
JOIN reported USING (language)
LEFT JOIN language_labels ON language = lang_code
GROUP BY ALL
