"""Stored tables that are updated incrementally as corrections arrive."""
