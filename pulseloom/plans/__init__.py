"""Predefined queries, each taking a SparkSession and a directory of input tables.

Each query composes the library's components with default settings and returns a DataFrame. Queries
that write output use a new directory in the shared scratch space and return the data read back.
"""
