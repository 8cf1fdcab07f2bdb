SELECT reported.language AS needle, page, total_views
FROM wide_totals
JOIN reported ON contains(page, reported.language)
