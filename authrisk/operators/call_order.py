"""Merge logs that arrive with different delays into the engine's global call order.

A collector records each delivery with its `log_name`, `seq` and `batch_no`. A log's watermark after a batch is the
highest `seq` delivered for it so far, and the batch's frontier is the minimum watermark across all logs. A row's status
is determined by the first batch whose frontier reaches it: the row is `released` with that batch if it has arrived by
then, and is `out_of_order` if it arrives later. Until such a batch exists, it is `held`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    percentile_approx,
    try_subtract,
    when,
)

from authrisk.functions.search import with_lower_bound_index
from authrisk.operators.milestones import AsOfLookup
from authrisk.operators.timeline import Timeline, running_first
from authrisk.runtime import compute_task_count, union_all
from authrisk.schemas import BEFORE_LOG, TABLES

RELEASED = "released"
HELD = "held"
OUT_OF_ORDER = "out_of_order"

# Columns that uniquely identify a call.
CALL_KEY = ["log_name", "seq"]

# Entry kinds, in their sort order within a call.
_KNOWN, _DELIVERY, _CONTENTS = range(3)

_SAMPLES_PER_RANGE = 200


def delivered_calls(
    deliveries: DataFrame, logs: Mapping[str, DataFrame], known: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated rows of `logs` listed in `deliveries`, with `log_name` and the earliest `landed_batch`.

    Columns from other logs are null. Heartbeats (deliveries with no matching row) and deliveries whose `CALL_KEY` is
    already in `known` produce no output. All three inputs are combined in a single shuffle and sort.
    """
    log_rows = union_all(
        df.withColumn("log_name", lit(name)) for name, df in logs.items()
    )
    inputs_by_kind = {
        _DELIVERY: deliveries.select(*CALL_KEY, "batch_no"),
        _CONTENTS: log_rows,
    }
    if known is not None:
        inputs_by_kind[_KNOWN] = known.select(CALL_KEY)
    entries = union_all(
        df.withColumn("_kind", lit(kind)) for kind, df in inputs_by_kind.items()
    )
    entries = entries.where("seq IS NOT NULL").withColumn(
        "_batch", coalesce("batch_no", lit(2**63 - 1))
    )
    return (
        Timeline.of(entries, *CALL_KEY, order=("_kind", "_batch"))
        .before(
            _first_kind=running_first("_kind"), landed_batch=running_first("batch_no")
        )
        .rows()
        .where(f"_kind = {_CONTENTS} AND _first_kind = {_DELIVERY}")
        .select(*CALL_KEY, "landed_batch", *log_rows.drop(*CALL_KEY).columns)
    )


def compute_batch_watermarks(
    deliveries: DataFrame, marks: Mapping[str, int | None]
) -> DataFrame:
    """Return the watermarks of the `slowest` and `fastest` logs after each `batch_no`.

    `marks` maps each log to its watermark before these deliveries. A log with no deliveries yet is at `BEFORE_LOG`.
    The running maximum is computed after aggregation, so its window processes only one row per batch.
    """
    initial_watermarks = {
        log: BEFORE_LOG if seq is None else seq for log, seq in marks.items()
    }
    window = Window.orderBy("batch_no")
    watermarks = [
        greatest(F.max(log).over(window), lit(seq).cast("long"))
        for log, seq in initial_watermarks.items()
    ]
    max_seq_per_log = (
        F.max(when(col("log_name") == log, col("seq"))).alias(log) for log in marks
    )
    slowest = array_min(array(watermarks)).alias("slowest")
    fastest = array_max(array(watermarks)).alias("fastest")
    return (
        deliveries.groupBy("batch_no")
        .agg(*max_seq_per_log)
        .select("batch_no", slowest, fastest)
    )


def compute_frontier_advances(
    deliveries: DataFrame,
    marks: Mapping[str, int | None],
    frontier: int | None,
    most_lag: int | None = None,
) -> DataFrame:
    """Return each `batch_no` that advances the frontier, with the previous value (`seq`) and the new `frontier`.

    Resumes from `marks` and `frontier`. The frontier never decreases, and lags the fastest log by at most `most_lag`.
    """
    initial_frontier = BEFORE_LOG if frontier is None else frontier
    lag_cutoff = try_subtract("fastest", lit(most_lag).cast("long"))
    return (
        compute_batch_watermarks(deliveries, marks)
        .select(
            "batch_no",
            greatest("slowest", lag_cutoff, lit(initial_frontier)).alias("frontier"),
        )
        .withColumn(
            "seq",
            lag("frontier", default=initial_frontier).over(Window.orderBy("batch_no")),
        )
        .where("frontier > seq")
    )


def assign_release_batches(
    calls: DataFrame, advances: DataFrame, frontier: int | None
) -> DataFrame:
    """Add `status` and `released_batch` to the output of `delivered_calls`, given the `advances` since `frontier`."""
    joined = AsOfLookup(advances).latest_before(
        calls.withColumn("_log", F.hash("log_name").cast("long")),
        "_move",
        col("seq"),
        row_id="_log",
    )
    status = (
        when(col("seq") <= lit(frontier), OUT_OF_ORDER)
        .when(expr("_move IS NULL OR seq > _move.frontier"), HELD)
        .when(expr("_move.batch_no < landed_batch"), OUT_OF_ORDER)
        .otherwise(RELEASED)
    )
    released_batch = when(status == RELEASED, col("_move.batch_no"))
    return joined.select(
        *calls.columns, status.alias("status"), released_batch.alias("released_batch")
    )


def assign_call_numbers(released_calls: DataFrame, earlier: int = 0) -> DataFrame:
    """Add a sequential `call_no`, ordered by `seq` and then `log_name`, starting at `earlier` + 1.

    Calls are range-partitioned by `seq` in a single shuffle. That column is scanned several times, so the input should
    be materialized. One offset per range is broadcast.
    """
    boundaries = _sample_range_boundaries(released_calls)
    calls_with_range = with_lower_bound_index(
        released_calls, "_range", boundaries, col("seq")
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count") + earlier
    range_offsets = (
        calls_with_range.groupBy("_range")
        .count()
        .select("_range", offset.alias("_opening"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy("seq", "log_name")
    )
    return (
        calls_with_range.repartitionById(len(boundaries) + 1, "_range")
        .withColumn("_nth", row_number)
        .join(broadcast(range_offsets), "_range", "left")
        .select(*released_calls.columns, expr("_opening + _nth AS call_no"))
    )


def _sample_range_boundaries(calls: DataFrame) -> list[int]:
    """Return the `seq` boundaries that split `calls` into one range per task. Sampling affects only the boundaries."""
    row_count = calls.count()
    if (num_ranges := compute_task_count(calls.sparkSession, row_count)) == 1:
        return []
    sample = calls.select("seq").sample(
        fraction=min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), seed=0
    )
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return (
        sample.agg(percentile_approx("seq", quantiles, 20 * num_ranges)).first()[0]
        or []
    )


def split_calls_by_log(calls: DataFrame, logs: Sequence[str]) -> dict[str, DataFrame]:
    """Split `calls` into one DataFrame per log, each with that log's original columns."""
    return {
        log: calls.where(col("log_name") == log).select(*TABLES[log].names)
        for log in logs
    }
