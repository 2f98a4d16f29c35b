"""Streams that read a collector's delivery manifest and merge the five logs it references into one call log.

Files of `log_deliveries` must arrive in `batch_no` order, as complete batches, and after the rows they reference are in
the input tables. The result does not depend on how many delivery batches a micro-batch contains.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from authrisk.operators import call_order
from authrisk.operators.call_order import CALL_KEY, HELD, OUT_OF_ORDER, RELEASED
from authrisk.operators.skew import bloom_prefilter
from authrisk.plans.increments import (
    run_increment,
    filter_after_watermark,
    max_watermark,
)
from authrisk.runtime import is_small, union_all, materialize_to_parquet
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store, Transaction
from authrisk.streaming.frontier import FRONTIER, delivery_watermark_key, overdue_seq
from authrisk.streaming.runner import Stream, build_transactional_stream
from authrisk.streaming.service import LOGS, take_calls

# Every delivered row is stored, with its payload, in exactly one of these tables.
CALL_TABLES = ("calls", "held_calls", "late_calls")


def merge_logs(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Append rows from the five logs to `calls` in global order, once no log can deliver an earlier row.

    While any log lags, rows from the others are buffered in `held_calls`. Rows that arrive behind the frontier go to
    `late_calls`, which `rescore_out_of_order` reads. Calls are numbered from 1 and never updated. If `most_lag` is set,
    the frontier trails the leading log by at most that amount, so a stalled log shipper does not block the output.
    """

    def process_batch(txn: Transaction, batch: Mapping[str, DataFrame]) -> None:
        _merge_deliveries(txn, batch["log_deliveries"], inputs, settings.most_lag)

    return [
        build_transactional_stream(
            process_batch, {"log_deliveries": inputs.stream("log_deliveries")}, store
        )
    ]


def run_merged_engine(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Merge the five logs as in `merge_logs` and process the calls as in `run_engine`, in a single commit."""

    def process_batch(txn: Transaction, batch: Mapping[str, DataFrame]) -> None:
        calls = _merge_deliveries(
            txn, batch["log_deliveries"], inputs, settings.most_lag
        )
        run_increment(
            take_calls,
            call_order.split_calls_by_log(calls, LOGS),
            inputs,
            txn,
            settings,
        )

    return [
        build_transactional_stream(
            process_batch, {"log_deliveries": inputs.stream("log_deliveries")}, store
        )
    ]


def _merge_deliveries(
    txn: Transaction, deliveries: DataFrame, inputs: Inputs, max_lag: int | None
) -> DataFrame:
    """Merge complete delivery batches into the call tables and return the newly released calls."""
    deliveries = deliveries.where(col("log_name").isin(*LOGS))
    watermarks = {log: txn.marks.get(delivery_watermark_key(log)) for log in LOGS}
    prev_frontier = txn.marks.get(FRONTIER)
    seq_ranges_df = deliveries.groupBy("log_name").agg(
        array(F.min("seq"), F.max("seq"))
    )
    seq_ranges = dict.fromkeys(LOGS, (None, None)) | dict(seq_ranges_df.collect())
    new_watermarks = {
        delivery_watermark_key(log): max_watermark(watermarks[log], max_seq)
        for log, (_, max_seq) in seq_ranges.items()
    }
    min_watermark = (
        None if None in new_watermarks.values() else min(new_watermarks.values())
    )
    frontier = max_watermark(
        prev_frontier, min_watermark, overdue_seq(new_watermarks, max_lag)
    )
    txn.marks |= new_watermarks | {FRONTIER: frontier}

    # Read only each log's delivered `seq` range, from both the inputs and the existing calls.
    range_filters = {
        log: col("seq").between(lit(min_seq), lit(max_seq))
        for log, (min_seq, max_seq) in seq_ranges.items()
    }
    logs = {log: inputs.read_optional(log).where(range_filters[log]) for log in LOGS}
    existing_keys = None
    if "calls" in txn.before.tables:
        in_delivered_range = reduce(
            or_, ((col("log_name") == log) & range_filters[log] for log in LOGS)
        )
        existing_keys = union_all(
            txn.before.read(table).select(CALL_KEY) for table in CALL_TABLES
        ).where(in_delivered_range)
        logs, existing_keys = _prune_unreferenced_history(
            logs, existing_keys, deliveries, watermarks
        )
    pending = call_order.delivered_calls(deliveries, logs, existing_keys)
    if existing_keys is not None and frontier != prev_frontier:
        pending = pending.unionByName(
            txn.take_out("held_calls", col("seq") <= frontier).select(pending.columns)
        )

    frontier_advances = call_order.compute_frontier_advances(
        deliveries, watermarks, prev_frontier, max_lag
    )
    classified = call_order.assign_release_batches(
        pending, frontier_advances, prev_frontier
    )
    classified = materialize_to_parquet(
        classified, apart_by=["status", "log_name"]
    ).select(classified.columns)
    released, held, late = (
        classified.where(col("status") == status)
        for status in (RELEASED, HELD, OUT_OF_ORDER)
    )
    txn.append("late_calls", late.drop("released_batch"))
    txn.append("held_calls", held.drop("released_batch"))
    # Partition by log, since each is read many times. An existing table keeps its partitioning, as layouts cannot mix.
    partition_cols = (
        txn.before.tables["calls"].partition_by
        if "calls" in txn.before.tables
        else ["log_name"]
    )
    calls = txn.append(
        "calls",
        call_order.assign_call_numbers(released, txn.marks.get("calls", 0)),
        partition_cols,
    )
    txn.marks["calls"] = txn.marks.get("calls", 0) + released.count()
    return calls.result()


def _prune_unreferenced_history(
    logs: Mapping[str, DataFrame],
    existing_keys: DataFrame,
    deliveries: DataFrame,
    watermarks: Mapping[str, int | None],
) -> tuple[Mapping[str, DataFrame], DataFrame]:
    """Prune `logs` and `existing_keys` of most rows at or below their log's watermark that are not in `deliveries`.

    Otherwise, a single late or duplicate delivery would reshuffle the entire history since its `seq`.
    """
    if is_small(existing_keys):
        return logs, existing_keys
    history_filters = {
        log: col("seq") <= lit(watermark) for log, watermark in watermarks.items()
    }
    is_late = reduce(
        or_, ((col("log_name") == log) & history_filters[log] for log in logs)
    )
    late_seqs = materialize_to_parquet(deliveries.where(is_late).select("seq"))
    pruned_logs = {
        log: filter_after_watermark(df, watermarks[log]).union(
            bloom_prefilter(df.where(history_filters[log]), late_seqs, "seq")
        )
        for log, df in logs.items()
        if not is_small(df)
    }
    return {**logs, **pruned_logs}, bloom_prefilter(existing_keys, late_seqs, "seq")
