SELECT page, ds, views, revision_id FROM winning_revisions WHERE views IS NOT NULL
UNION ALL
SELECT page, ds, views, NULL FROM daily_counts ANTI JOIN winning_revisions USING (page, ds)
