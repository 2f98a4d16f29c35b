"""Stateless column expressions for both batch and streaming DataFrames.

Building an expression requires one JVM call per node, so expressions used in every micro-batch are cached.
"""
