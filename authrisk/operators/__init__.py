"""The risk engine, implemented as DataFrame transformations.

Logs have at-least-once delivery, so operators that read a log tolerate redelivered rows and count each `seq`
once. Most deduplicate as part of a shuffle they already need.
"""
