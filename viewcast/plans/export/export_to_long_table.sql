SELECT file_name, line_no, ds, page, views
FROM export_cells
WHERE views IS NOT NULL
