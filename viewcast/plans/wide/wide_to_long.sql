SELECT page, ds, t, cell AS views
FROM wide_cells
