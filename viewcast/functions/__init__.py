"""Expressions on single rows, as columns or as SQL text. None of them starts a job."""
