"""Helpers for running a job once against an isolated scratch store."""

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from authrisk.runtime import input_bytes, new_scratch_path
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Snapshot, Store
from authrisk.streaming.runner import StreamJob, backfill

_BYTES_PER_STATE_PARTITION = 2**21


def run_job(
    job: Callable[[Inputs, Store, Settings], None],
    inputs: Inputs,
    settings: Settings = Settings(),
) -> Snapshot:
    """Run a batch job and return a snapshot of its output tables."""
    store = Store(inputs.spark, new_scratch_path(inputs.spark))
    job(inputs, store, settings)
    return store.snapshot()


def run_stream(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    logs: Sequence[str],
    batches: int = 3,
    hold_back: bool = False,
) -> Snapshot:
    """Replay the stored `logs` through a streaming job in `batches` micro-batches and return its output tables."""
    scratch_dir = new_scratch_path(spark)
    inputs = Inputs(spark, data_dir, landing=f"{scratch_dir}/landing")
    store = Store(spark, f"{scratch_dir}/store")
    num_partitions = state_partitions(
        spark, sum(input_bytes(inputs.read(log)) for log in logs)
    )
    backfill(
        job,
        logs,
        inputs,
        store,
        Settings(state_partitions=num_partitions, hold_back=hold_back),
        batches,
    )
    return store.snapshot()


def state_partitions(spark: SparkSession, log_bytes: int) -> int:
    """Choose the number of state partitions for a stream whose total input size is known in advance.

    In every micro-batch, each partition writes files, and its task sends the driver a metric for every other partition.
    Beyond one partition per core, the count therefore grows with the square root of the input size, which keeps the
    metrics traffic linear in the input size.
    """
    partitions_by_size = 1 + log_bytes // _BYTES_PER_STATE_PARTITION
    num_partitions = max(
        min(partitions_by_size, spark.sparkContext.defaultParallelism),
        isqrt(partitions_by_size),
    )
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def lower_hex(column: str) -> Column:
    """Encode a binary column as lowercase hex for display and comparison."""
    return lower(F.hex(column))
