"""Diagnostics, models, forecasts and backtests with one series per page."""
