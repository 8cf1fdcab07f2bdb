"""The study of each language's mean daily views: diagnostics, models and backtests."""
