"""Build streaming queries from incremental steps, and run them continuously, until idle, or as a backfill."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from authrisk.plans.increments import Step, run_increment
from authrisk.runtime import cached, empty_table, submit_in_background, union_all
from authrisk.schemas import MUST_PRECEDE
from authrisk.settings import Settings
from authrisk.sources.folder import AppendOnlyFolder
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store, Transaction
from authrisk.streaming.frontier import FRONTIER, release_buffered_rows, drop_heartbeats


@dataclass(frozen=True)
class Stream:
    """A restartable streaming query that passes each micro-batch of `rows` to `apply_batch`."""

    name: str
    rows: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    store: Store
    state_partitions: int | None = None
    output_mode: str = "append"

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint in the store's directory."""
        df = self.rows
        if self.state_partitions is not None:
            # The number of state partitions can only be set through the session config at query start.
            df = _with_cloned_session(
                df, {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            )
        writer = (
            df.writeStream.foreachBatch(self.apply_batch)
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}"
        ).start()


def _with_cloned_session(df: DataFrame, conf_overrides: Mapping[str, str]) -> DataFrame:
    """Rebind `df` to a clone of its session, so that `conf_overrides` do not affect other threads."""
    shared_session = df.sparkSession
    cloned_session = df.sparkSession.newSession()
    for name, value in {
        **shared_session.conf.getAll,
        **conf_overrides,
    }.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(name, value)
    view = f"stream_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return cloned_session.readStream.table(
            f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view)


StreamJob = Callable[[Inputs, Store, Settings], list[Stream]]


def build_transactional_stream(
    process_batch: Callable[[Transaction, Mapping[str, DataFrame]], None],
    streams: Mapping[str, DataFrame],
    store: Store,
) -> Stream:
    """Build a query that passes each micro-batch, split by source stream, to `process_batch` and commits its writes.

    Each batch is cached, so its files are read once and a stateful stream updates its state once.
    """
    columns_by_stream = {name: stream.columns for name, stream in streams.items()}

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark passes the batch in a temporary session clone, where adaptive execution may be disabled and the codegen
        # cache is empty. A union with an empty table rebinds it to the job's own session.
        batch_df = empty_table(store.spark, batch_df.schema).union(batch_df)
        with cached(batch_df), store.transaction() as txn:
            process_batch(
                txn,
                {
                    name: batch_df.where(f"_log = '{name}'").selectExpr(*columns)
                    for name, columns in columns_by_stream.items()
                },
            )

    merged = union_all(
        stream.withColumn("_log", lit(name)) for name, stream in streams.items()
    )
    return Stream("-".join(streams), merged, apply_batch, store)


def build_incremental_stream(
    step: Step,
    streams: Mapping[str, DataFrame],
    inputs: Inputs,
    store: Store,
    settings: Settings,
) -> Stream:
    """Build a query that applies `step` to each micro-batch of stateful `streams` derived from a single log.

    Each batch commits its output and progress together, so replaying it after a restart is idempotent.
    """
    stream = build_transactional_stream(
        lambda txn, logs: run_increment(step, logs, inputs, txn, settings),
        streams,
        store,
    )
    return replace(
        stream, state_partitions=settings.state_partitions, output_mode="update"
    )


def build_log_stream(
    step: Step,
    log_names: Sequence[str],
    inputs: Inputs,
    store: Store,
    settings: Settings,
    must_precede: Mapping[str, Sequence[str]] = MUST_PRECEDE,
    **extra_streams: DataFrame,
) -> Stream:
    """Like `build_incremental_stream`, for the logs' landing directories and `extra_streams`, each ordered by `seq`.

    Multiple logs are synchronized on a common frontier. With `hold_back` or `most_lag`, the frontier waits for every
    log. With only `batch_bytes`, it waits for logs that have unread files. Otherwise, rows are processed on arrival,
    and a row that arrives after one it `must_precede` is quarantined.
    """
    synchronize_logs = len(log_names) > 1 and (
        settings.awaits_silent_logs or inputs.batch_bytes is not None
    )

    def has_backlog(log: str, watermark: int | None) -> bool:
        return inputs.batch_bytes is not None and inputs.has_landed(
            log, beyond=watermark
        )

    def process_batch(txn: Transaction, batch: Mapping[str, DataFrame]) -> None:
        arrivals = {log: batch[log] for log in log_names}
        if synchronize_logs or FRONTIER in txn.marks:
            ready = release_buffered_rows(txn, arrivals, settings, has_backlog)
        else:
            ready = {log: drop_heartbeats(df) for log, df in arrivals.items()}
        run_increment(step, {**batch, **ready}, inputs, txn, settings, must_precede)

    return build_transactional_stream(
        process_batch,
        {log: inputs.arrivals(log) for log in log_names} | extra_streams,
        store,
    )


def drain(queries: Sequence[Stream]) -> None:
    """Process all available data, then stop."""
    for query in queries:
        query.start(availableNow=True).awaitTermination()


@contextmanager
def running(
    queries: Sequence[Stream], trigger_seconds: float
) -> Iterator[list[StreamingQuery]]:
    """Run the queries with a processing-time trigger of `trigger_seconds`, and stop them when the context exits."""
    active_queries = []
    try:
        for query in queries:
            active_queries.append(
                query.start(processingTime=f"{trigger_seconds} seconds")
            )
        yield active_queries
    finally:
        for query in active_queries:
            query.stop()


def backfill(
    job: StreamJob,
    log_names: Sequence[str],
    inputs: Inputs,
    store: Store,
    settings: Settings,
    num_batches: int = 3,
) -> None:
    """Replay stored logs through a streaming job by publishing consecutive `seq` ranges to its landing directory.

    A delivery manifest is split on `batch_no` instead. The job stops after each range and resumes from its checkpoint,
    so it can continue on live data afterwards. If it waits for idle logs, each range ends with a heartbeat per log.
    """
    tables = {name: inputs.read(name) for name in log_names}
    order_col = col("batch_no" if "log_deliveries" in log_names else "seq")
    quantiles = [batch / num_batches for batch in range(1, num_batches + 1)]
    order_values = union_all(table.select(order_col) for table in tables.values())
    boundaries, max_value = order_values.agg(
        percentile_approx(order_col, quantiles, 100), F.max(order_col)
    ).first()
    ranges = list(pairwise([None, *(boundaries or [])[:-1], max_value]))
    landing = AppendOnlyFolder(inputs.spark, inputs.landing)

    def stage_range(name: str, start: int | None, end: int | None) -> str:
        staging_path = f"_staging/{uuid.uuid4().hex}"
        df = tables[name] if start is None else tables[name].where(order_col > start)
        df.where(order_col <= lit(end)).write.parquet(f"{landing.path}/{staging_path}")
        return staging_path

    with ThreadPoolExecutor() as pool:
        staging_futures = [
            {
                name: submit_in_background(
                    pool, inputs.spark, partial(stage_range, name, *bounds)
                )
                for name in log_names
            }
            for bounds in ranges
        ]
        # Files within a range are unordered, so they must all be read in one micro-batch.
        queries = job(replace(inputs, batch_bytes=None), store, settings)
        for range_index, (futures_by_log, (_, end)) in enumerate(
            zip(staging_futures, ranges)
        ):
            for name, future in futures_by_log.items():
                landing.publish(
                    future.result(),
                    f"{name}/backfill-{range_index:05d}-{uuid.uuid4().hex}",
                )
                if (
                    settings.awaits_silent_logs
                    and len(log_names) > 1
                    and end is not None
                ):
                    inputs.send_heartbeat(name, end)
            drain(queries)
