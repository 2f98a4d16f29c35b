"""Token-bucket rate limiting with one bucket per key.

Whether a request consumes a token depends on every earlier denial, so a token bucket cannot be expressed as a window
function. Spark sorts each key's requests and computes the time between them, and NumPy runs the buckets, vectorized
across all keys in a batch.

Hot keys are split into slices, each of which depends on the token level at the end of the previous one. To process
them in parallel, each slice is simulated from many candidate start levels, and the results are chained in slice order.
If the chain reaches a start level that was not simulated, it continues with a prediction, and the next pass simulates
the predicted levels. Under sustained overload, the only state carried forward is a fractional token and its rounding
errors, which repeat with a short period, so a few passes converge for any number of slices.
The final result uses only levels that were actually computed, so it is identical to that of a single sequential pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, replace
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, max_by, when
from pyspark.sql.types import BooleanType, FloatType, StructType

from authrisk.functions.tokens import (
    MIN_LEVEL_RESOLUTION,
    Trial,
    predict,
    consume_tokens,
)
from authrisk.operators.hot_keys import SLICE_COLUMN
from authrisk.operators.timeline import Timeline, running_last
from authrisk.runtime import union_all, new_scratch_path
from authrisk.schemas import BEFORE_LOG
from authrisk.settings import Bucket

# Identifies one bucket within one slice, as (slice ID, bucket index).
BucketSlice = tuple[int, int]


def rate_limit(
    requests: DataFrame, key: str, bucket: Bucket, levels: DataFrame | None = None
) -> DataFrame:
    """Return the requests with a non-null `key`, adding `allowed` and `tokens_after` columns.

    Buckets start full, or resume from `levels` (see `get_bucket_levels`), even if those exceed the capacity. Refills
    use event time (`timestamp_unix`), so an out-of-order request removes tokens and can make the level negative. All
    arithmetic uses 32-bit floats.
    """
    decisions_df = spend_tokens(
        build_request_timeline(requests, key, levels), [bucket]
    ).rows()
    return decisions_df.select(
        *requests.columns,
        expr("allowed_0 AS allowed"),
        expr("tokens_0 AS tokens_after"),
    )


def get_bucket_levels(decisions_df: DataFrame, key: str) -> DataFrame:
    """Return each bucket's latest state (`key`, `tokens`, `last_refill`) from the output of `rate_limit`."""
    return decisions_df.groupBy(col(key).alias("key")).agg(
        max_by("tokens_after", "seq").alias("tokens"),
        max_by("timestamp_unix", "seq").alias("last_refill"),
    )


def build_request_timeline(
    requests: DataFrame, key: str, levels: DataFrame | None = None
) -> Timeline:
    """Build the input timeline for `spend_tokens`.

    Adds `_pause` (seconds since the previous request) and `_opening` (initial token level, on a key's first request).
    """
    events_df = requests.where(isnotnull(key)).withColumn("_saved", expr("float(NULL)"))
    sizing_df = events_df
    if levels is not None:
        saved_levels_df = levels.selectExpr(
            f"key AS `{key}`", "tokens AS _saved", "last_refill AS timestamp_unix"
        )
        events_df = union_all(
            [events_df, saved_levels_df.withColumn("seq", lit(BEFORE_LOG))]
        )

    is_first = coalesce("_last_seq", lit(BEFORE_LOG)) == BEFORE_LOG
    return (
        Timeline.of(events_df, key, sized_by=sizing_df)
        .before(
            _last_seq=running_last("seq"),
            _last_time=running_last("timestamp_unix"),
            _opening=running_last("_saved"),
        )
        .where("_saved IS NULL")
        .with_columns(
            _pause=expr("float(timestamp_unix - coalesce(_last_time, 0))"),
            _opening=when(is_first, coalesce("_opening", lit(math.inf).cast("float"))),
        )
        .transform(lambda df: df.drop("_saved", "_last_seq", "_last_time"))
    )


def spend_tokens(requests: Timeline, buckets: Sequence[Bucket]) -> Timeline:
    """Apply each bucket to a `build_request_timeline` result, adding `allowed_<i>` and `tokens_<i>` for bucket i."""
    ordinary_df = _apply_token_buckets(
        requests.ordinary.sortWithinPartitions(*requests.group, *requests.order),
        buckets,
        {},
    )
    if requests.hot is None:
        return replace(requests, ordinary=ordinary_df)
    # Partition by slice so that partition pruning limits each pass to the slices it simulates.
    path = new_scratch_path(ordinary_df.sparkSession)
    requests.hot.write.parquet(path, partitionBy=SLICE_COLUMN)
    hot_df = ordinary_df.sparkSession.read.schema(requests.hot.schema).parquet(path)
    order = [SLICE_COLUMN, *requests.group, *requests.order]
    start_levels = _resolve_slice_start_levels(
        hot_df, order, buckets, len(requests.hot_keys.cuts) + 1
    )
    sorted_df = hot_df.repartitionById(
        requests.hot_keys.partitions, SLICE_COLUMN
    ).sortWithinPartitions(*order)
    return replace(
        requests,
        ordinary=ordinary_df,
        hot=_apply_token_buckets(sorted_df, buckets, start_levels),
    )


def _extract_bucket_inputs(requests: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [
        requests[name].to_numpy(zero_copy_only=False) for name in ("_pause", "_opening")
    ]


def _group_by_slice(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterable[pa.RecordBatch]]]:
    """Group a sorted partition's batches by slice ID. The slice ID is None for a partition of non-hot keys."""

    def split_batches() -> Iterator[tuple[int | None, pa.RecordBatch]]:
        for batch in filter(len, batches):
            if SLICE_COLUMN not in batch.schema.names:
                yield None, batch
                continue
            slice_ids, offsets, sizes = np.unique(
                batch[SLICE_COLUMN].to_numpy(), return_index=True, return_counts=True
            )
            for slice_id, offset, size in zip(slice_ids.tolist(), offsets, sizes):
                yield slice_id, batch.slice(offset, size)

    for slice_id, group in groupby(split_batches(), key=lambda pair: pair[0]):
        yield slice_id, (batch for _, batch in group)


def _apply_token_buckets(
    requests: DataFrame,
    buckets: Sequence[Bucket],
    start_levels: dict[BucketSlice, float],
) -> DataFrame:
    schema = StructType(list(requests.drop("_pause", "_opening").schema))
    for index in range(len(buckets)):
        schema.add(f"allowed_{index}", BooleanType()).add(
            f"tokens_{index}", FloatType()
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_id, slice_batches in _group_by_slice(batches):
            tokens = [
                start_levels.get((slice_id, index), 0.0)
                for index in range(len(buckets))
            ]
            for batch in slice_batches:
                columns = batch.drop_columns(["_pause", "_opening"]).columns
                for index, bucket in enumerate(buckets):
                    allowed, levels = consume_tokens(
                        *_extract_bucket_inputs(batch), bucket, tokens[index]
                    )
                    tokens[index] = levels[-1]
                    columns += [allowed, levels]
                yield pa.record_batch(columns, names=schema.names)

    return requests.mapInArrow(process_partition, schema)


def _try_levels(
    hot: DataFrame,
    buckets: Sequence[Bucket],
    wanted: dict[BucketSlice, tuple[float, float]],
    order: Sequence[str],
) -> dict[BucketSlice, Trial]:
    """Run a `Trial` for each bucket slice in `wanted`, which maps it to its (lowest start level, period)."""

    def simulate_slice(requests: pa.Table) -> pa.Table:
        slice_id = requests[SLICE_COLUMN][0].as_py()
        bucket_inputs = _extract_bucket_inputs(
            requests.sort_by([(name, "ascending") for name in order])
        )
        bucket_slices = wanted.keys() & {
            (slice_id, index) for index in range(len(buckets))
        }
        trials = {
            bucket_slice: Trial.run(
                *bucket_inputs, buckets[bucket_slice[1]], *wanted[bucket_slice]
            )
            for bucket_slice in bucket_slices
        }
        return pa.Table.from_pylist(
            [
                {"leg": bucket_slice, **asdict(trial)}
                for bucket_slice, trial in trials.items()
            ]
        )

    slices_df = hot.where(
        f"{SLICE_COLUMN} IN ({', '.join({str(slice_id) for slice_id, _ in wanted})})"
    )
    schema = "leg array<long>, lowest double, period double, ends array<float>, grain double, is_exact boolean"
    trials_table = (
        slices_df.select(*order, "_pause", "_opening")
        .groupBy(SLICE_COLUMN)
        .applyInArrow(simulate_slice, schema)
        .toArrow()
    )
    columns = (column.to_numpy() for column in trials_table.columns)
    return {
        tuple(bucket_slice.tolist()): Trial(*fields)
        for bucket_slice, *fields in zip(*columns)
    }


def _resolve_slice_start_levels(
    hot: DataFrame, order: Sequence[str], buckets: Sequence[Bucket], slice_count: int
) -> dict[BucketSlice, float]:
    """Compute the exact token level of every bucket at the start of every slice.

    Each pass collects 2 KB per bucket slice to the driver.
    """
    pending = dict.fromkeys(
        product(range(slice_count), range(len(buckets))), (0.0, MIN_LEVEL_RESOLUTION)
    )
    trials: dict[BucketSlice, list[Trial]] = defaultdict(list)
    start_levels: dict[BucketSlice, float] = {}
    while pending:
        for bucket_slice, trial in _try_levels(hot, buckets, pending, order).items():
            trials[bucket_slice].append(trial)
        pending = {}
        for index in range(len(buckets)):
            # The first slice begins with a key's first request, which sets its own initial level, so any value works.
            level = 0.0
            for bucket_slice, next_slice in pairwise(
                sorted(
                    bucket_slice for bucket_slice in trials if bucket_slice[1] == index
                )
            ):
                start_levels[next_slice], is_exact = predict(
                    trials[bucket_slice], level
                )
                if not is_exact:
                    pending[bucket_slice] = level, trials[bucket_slice][-1].grain
                level = start_levels[next_slice]
    return start_levels
