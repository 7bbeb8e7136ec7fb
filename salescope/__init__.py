"""Retail sales analytics on Spark DataFrames.

Operators take and return DataFrames; ``salescope.jobs`` wires them to a folder of
Parquet tables. See README.md for the list of jobs.
"""

__all__ = ["jobs"]
