"""Recursions and small numerical solvers that SQL cannot express, vectorised over the series in an Arrow batch.

Spark builds, filters and distributes the series and does all scoring. A kernel receives only series that
are eligible for modelling, and its result for one series never depends on the others in the batch.
"""
