"""Jobs that read the wide CSV export."""
