"""Size limits, the shared scratch directory and other Spark session utilities."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Executor, Future
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

T = TypeVar("T")

_SMALL_TASK_BYTES = 200_000
_SMALL_TASK_ROWS = 10_000

# A cluster under-reports its core count while executors are still starting.
_MIN_CORES = 8

# Defaults for the `spark.authrisk.*` session settings. They select execution strategies and never affect results.
LIMITS = {
    "hotKeyRows": 50_000,
    "taskRows": 200_000,
    "smallInputBytes": 8 * 2**20,
    "broadcastRows": 100_000,
    "broadcastModelBytes": 64 * 2**20,
    "filterWords": 2**22,
    "wholeStateBytes": 16 * 2**20,
    "stateBucketBytes": 16 * 2**20,
}


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a size limit, falling back to its default in `LIMITS`."""
    return int(spark.conf.get(f"spark.authrisk.{name}", str(LIMITS[name])))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of `rows` from planner statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the source data of `rows` is small enough for a single task to read."""
    return input_bytes(rows) <= get_size_limit(rows.sparkSession, "smallInputBytes")


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Compute a task count that limits each task to `taskRows` rows and avoids idle cores."""
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    min_tasks = math.ceil(row_count / get_size_limit(spark, "taskRows"))
    if min_tasks > cores:
        return cores * math.ceil(min_tasks / cores)
    return max(min_tasks, min(1 + row_count // _SMALL_TASK_ROWS, cores))


def count_if_large(*logs: DataFrame) -> int | None:
    """Count all rows in `logs`, which should be cheap to scan. Return None without running a job if all are small."""
    return (
        None
        if all(map(is_small, logs))
        else union_all(log.select(lit(1)) for log in logs).count()
    )


def partition_by(
    rows: DataFrame, *columns: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by `columns` before expensive work, using `compute_task_count` if an estimated `row_count` is given.

    Adaptive query execution would coalesce a small input onto one or two cores. It sizes partitions by compressed bytes
    and never adds any, so it could also make a single task hold millions of narrow rows in memory.
    """
    if row_count is not None:
        # Spark drops the partitioning key when there is only one partition, so a join would shuffle again.
        return rows.repartition(
            max(compute_task_count(rows.sparkSession, row_count), 2), *columns
        )
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    if size_bytes > get_size_limit(spark, "smallInputBytes"):
        return rows.repartition(*columns)
    return rows.repartition(
        min(1 + size_bytes // _SMALL_TASK_BYTES, spark.sparkContext.defaultParallelism),
        *columns,
    )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect a narrow DataFrame, or return None if it has too many rows to broadcast."""
    max_rows = get_size_limit(df.sparkSession, "broadcastRows")
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame after checking its row count; leave larger ones to a shuffle join."""
    return df if collect_if_small(df.select()) is None else broadcast(df)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def submit_in_background(
    pool: Executor, spark: SparkSession, func: Callable[[], T]
) -> Future[T]:
    """Submit `func` to `pool` under the caller's Spark job group so that cancellation propagates to it."""
    return pool.submit(inheritable_thread_target(spark)(func))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimiser recognises as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def values_to_dataframe(
    spark: SparkSession, name: str, values: Iterable[str | int]
) -> DataFrame:
    """Create a single-column DataFrame. Union it with a report's input so that groups with no data still get a row."""
    return spark.sql(f"SELECT explode(array({', '.join(map(repr, values))})) AS {name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It may be unset only in local mode, which falls back to Spark's temporary directory. Spark deletes that on shutdown.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        scratch_dir = f"{SparkFiles.getRootDirectory()}/scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/authrisk-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared scratch directory so that the result survives executor loss."""
    get_shared_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, apart_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage with accurate size statistics.

    Use this instead of `truncate_lineage` in loops. A checkpoint keeps the planner's size estimate, and joins multiply
    those estimates, so after several iterations they have millions of digits and query planning stalls.

    The `apart_by` partition columns come last in the result, and filters on them benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=list(apart_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize expensive `rows` for repeated scans, which a `Timeline` performs unless the input is small."""
    return rows if is_small(rows) else materialize_to_parquet(rows)
