"""Predefined queries. Each takes a SparkSession and the input data directory, and uses the default settings.

A query that wraps a job runs it against a new store in the shared scratch directory and returns the job's
output. The `sql` directory has plain SQL equivalents of many queries, used as documentation and in tests.
"""
