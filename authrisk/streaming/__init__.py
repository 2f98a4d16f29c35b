"""Structured Streaming jobs for the risk engine.

A streaming job takes `(inputs, store, settings)` and returns its queries, upstream first, for `runner` to execute.

Order-dependent state (profiles, sessions, token buckets) is kept in the store's tables, and each micro-batch is
processed by the batch operators. A per-key stateful function would have to process a hot key's entire batch in one
task, whereas the batch operators split it across tasks. Order-independent state (replay detection, both sides of a
stream-stream join) is kept in Spark's state store.
"""
