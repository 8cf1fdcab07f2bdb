SELECT language, lang_name AS label, count(*) AS n_pages, language IN (FROM reported) AS is_kept
FROM wide_rows
LEFT JOIN language_labels ON language = lang_code
GROUP BY language, lang_name
