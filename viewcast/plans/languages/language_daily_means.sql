SELECT language, ds, t, n_pages, y AS mean_views, lang_name AS label
FROM language_means
JOIN reported USING (language)
LEFT JOIN language_labels ON language = lang_code
