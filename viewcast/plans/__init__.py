"""Jobs and reports, grouped by subject area.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. If the result can be expressed in SQL, an adjacent
``<query>.sql`` file provides a DuckDB reference implementation that the tests compare against.
"""
