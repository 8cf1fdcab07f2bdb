"""Batch reports on the hourly feed."""
