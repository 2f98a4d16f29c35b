"""Batch jobs. Each takes `(inputs, store, settings)` and commits all its tables atomically, so it is safe to rerun."""
