"""Reports on the wide table, which has one row per page and one column per day."""
