SELECT page, ds, views, n_records
FROM record_days
