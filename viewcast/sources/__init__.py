"""Read input tables and CSV exports, and write results safely."""
