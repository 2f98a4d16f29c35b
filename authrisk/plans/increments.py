"""Incremental log processing shared by scheduled runs and streaming micro-batches."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from authrisk.operators.call_order import OUT_OF_ORDER
from authrisk.operators.conform import LOG_VALIDATORS
from authrisk.runtime import (
    empty_table,
    input_bytes,
    materialize_for_reuse,
    get_size_limit,
    union_all,
)
from authrisk.schemas import MUST_PRECEDE, STATE_KEYS, TABLES
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store, Transaction

logger = logging.getLogger(__name__)

_LEAST_BUCKETS, _MOST_BUCKETS = 4, 4096


@dataclass(frozen=True)
class StateSubset:
    """The subset of a state table that a step reads and updates.

    Attributes:
        rows: The stored rows, or None if there are none yet.
        save: Callback that writes the updated subset. It expects every row in the subset plus any new rows. For a
            history table, only new or changed rows are required.
    """

    rows: DataFrame | None
    save: Callable[[DataFrame], object]


@dataclass(frozen=True)
class Increment:
    """The context passed to an incremental processing step.

    Attributes:
        run: The transaction that commits the step's writes together with the log watermarks.
        logs: The unprocessed rows of each log, keyed by log name.
    """

    run: Transaction
    logs: Mapping[str, DataFrame]
    inputs: Inputs
    settings: Settings

    def has_rows(self, log_name: str) -> bool:
        """Return whether the log has new rows."""
        return self.run.marks.get(log_name) != self.run.before.marks.get(log_name)

    def admit(self, log_name: str) -> DataFrame:
        """Return the log's valid new rows and append the invalid ones to `<log_name>_quarantine`."""
        self.run.append(
            f"{log_name}_quarantine",
            LOG_VALIDATORS[log_name].rejected(self.logs[log_name]),
        )
        return LOG_VALIDATORS[log_name].accepted(self.logs[log_name])

    def state(
        self, table: str, active: DataFrame | None, seeded: bool = True
    ) -> StateSubset:
        """Load a state table as of the previous run.

        A small table is read and written in full. A large one is hash-bucketed by key, and only buckets containing
        an `active` key are read. The table is rebucketed whenever it has grown fourfold.

        Args:
            table: A table name from `STATE_KEYS`.
            active: Rows containing every key the step may update, or None if it may update any key.
            seeded: Whether the first run initializes state from the input table instead of starting empty.
        """
        key = STATE_KEYS[table]
        if (
            active is not None
            and (bucket_rows := self._own_buckets(table, active)) is not None
        ):
            return StateSubset(
                _filter_by_log_keys(bucket_rows, active, key),
                partial(self.run.upsert, table, key=[key]),
            )

        stored = self.run.before.get(table)
        if stored is None and seeded:
            stored = self.inputs.read_optional(table)
        rows = stored if active is None else prune_state(stored, active, key)
        if rows is stored:
            return StateSubset(rows, partial(self.run.replace, table))
        inactive_rows = _filter_by_log_keys(stored, active, key, "left_anti")
        num_buckets = self._bucket_count(input_bytes(stored))
        return StateSubset(
            rows,
            lambda updates: self.run.lay_out(
                table, updates.unionByName(inactive_rows), [key], num_buckets
            ),
        )

    def history(self, table: str, key: Sequence[str], active: DataFrame) -> StateSubset:
        """Like `state`, but load a history table, where rows accumulate per entity and only the latest are updated.

        Args:
            table: The history table name. The table is empty on the first run.
            key: The entity column used for bucketing, followed by the columns that identify a row within an entity.
            active: Rows containing every entity whose history the step may update.
        """
        bucket_key = key[0]
        upsert = partial(self.run.upsert, table, key=key)
        if (bucket_rows := self._own_buckets(table, active)) is not None:
            return StateSubset(
                _filter_by_log_keys(bucket_rows, active, bucket_key), upsert
            )

        stored = self.run.before.get(table)
        rows = prune_state(stored, active, bucket_key)

        def merge_and_rebucket(updates: DataFrame) -> None:
            updates = materialize_for_reuse(updates)
            merged = updates.unionByName(stored.join(updates, list(key), "left_anti"))
            self.run.lay_out(
                table, merged, key, self._bucket_count(input_bytes(stored))
            )

        return StateSubset(rows, upsert if rows is stored else merge_and_rebucket)

    def _own_buckets(self, table: str, active: DataFrame) -> DataFrame | None:
        """Read the buckets containing the `active` keys, or return None if the table has no buckets or too few."""
        snapshot = self.run.before
        if (buckets := snapshot.buckets_of(table, active)) is None:
            return None
        bucket_rows = snapshot.read(table, buckets)
        num_buckets = len(snapshot.tables[table].buckets)
        table_bytes = input_bytes(bucket_rows) * num_buckets // max(len(buckets), 1)
        # One entity's long history can skew a few buckets, so check the full table size before rebucketing.
        if self._bucket_count(table_bytes) >= 4 * num_buckets:
            table_bytes = input_bytes(snapshot.read(table))
        return (
            bucket_rows if self._bucket_count(table_bytes) < 4 * num_buckets else None
        )

    def _bucket_count(self, table_bytes: int) -> int:
        required_buckets = table_bytes // get_size_limit(
            self.inputs.spark, "stateBucketBytes"
        )
        return min(
            max(1 << required_buckets.bit_length(), _LEAST_BUCKETS), _MOST_BUCKETS
        )


Step = Callable[[Increment], object]


def run_increment(
    step: Step,
    logs: Mapping[str, DataFrame],
    inputs: Inputs,
    txn: Transaction,
    settings: Settings,
    must_precede: Mapping[str, Sequence[str]] = MUST_PRECEDE,
) -> None:
    """Run `step` on the rows of `logs` that can still be applied in sequence order.

    A row's `seq` must be above the watermark (last applied `seq`) of its own log and of every log it `must_precede`.
    Applying an older row would overwrite or miss the effects of later rows, so older rows are checked against the
    store's `<log>_seen` table. Those already seen are duplicates from a redelivery or a retried run or batch, and are
    ignored. The rest are appended once to `<log>_quarantine` as `out_of_order`.
    """
    previous_watermarks = {name: txn.marks.get(name) for name in logs}
    cutoffs = {
        name: max_watermark(
            *map(previous_watermarks.get, (name, *must_precede.get(name, ())))
        )
        for name in logs
    }
    new_watermarks = dict(previous_watermarks)
    for name, (min_seq, max_seq) in _get_seq_ranges(logs).items():
        if cutoffs[name] is None or max_seq > cutoffs[name]:
            new_watermarks[name] = max_seq
        if name in TABLES:
            txn.append(
                f"{name}_seen",
                filter_after_watermark(logs[name], cutoffs[name]).select("seq"),
            )
            if cutoffs[name] is not None and min_seq <= cutoffs[name]:
                _quarantine_late_rows(txn, name, logs[name], min_seq, cutoffs[name])
    txn.marks |= new_watermarks
    if not new_watermarks.items() <= txn.before.marks.items():
        logger.info(
            "advancing %s from %s to %s",
            txn.before.root,
            previous_watermarks,
            new_watermarks,
        )
        step(
            Increment(
                txn,
                {
                    name: filter_after_watermark(log_df, cutoffs[name])
                    for name, log_df in logs.items()
                },
                inputs,
                settings,
            )
        )


def _get_seq_ranges(logs: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Compute the minimum and maximum `seq` of each non-empty log in a single job."""
    seq_df = union_all(
        log_df.selectExpr(f"seq AS {name}") for name, log_df in logs.items()
    )
    ranges = seq_df.selectExpr(
        *(f"struct(min({name}), max({name}))" for name in logs)
    ).first()
    return {
        name: (min_seq, max_seq)
        for name, (min_seq, max_seq) in zip(logs, ranges)
        if max_seq is not None
    }


def _quarantine_late_rows(
    txn: Transaction, name: str, log_df: DataFrame, min_seq: int, watermark: int
) -> None:
    in_late_range = col("seq").between(min_seq, watermark)
    late_rows = log_df.where(in_late_range).dropDuplicates(["seq"])
    if (seen := txn.before.get(f"{name}_seen")) is not None:
        late_rows = late_rows.join(seen.where(in_late_range), "seq", "left_anti")
    if name in LOG_VALIDATORS:
        late_rows = LOG_VALIDATORS[name].enrich(late_rows)
    quarantined = txn.append(
        f"{name}_quarantine", late_rows.withColumn("status", lit(OUT_OF_ORDER))
    ).result()
    if count := quarantined.count():
        logger.warning(
            "%d rows of %s came after seq %d was applied, and are quarantined",
            count,
            name,
            watermark,
        )
        txn.append(f"{name}_seen", quarantined.select("seq"))


def process_new_files(
    step: Step,
    log_names: Sequence[str],
    inputs: Inputs,
    store: Store,
    settings: Settings,
    optional: Sequence[str] = (),
) -> None:
    """Call `run_increment` on new files from the input tables in `log_names` and any `optional` ones that exist.

    The store's `<log>_files` table tracks processed files so that later runs skip them.
    """
    with store.transaction() as txn:
        logs = {name: empty_table(inputs.spark, TABLES[name]) for name in optional}
        for name in (*log_names, *filter(inputs.has, optional)):
            logs[name], files = inputs.read_new(name, txn.before.get(f"{name}_files"))
            txn.append(f"{name}_files", files)
        run_increment(step, logs, inputs, txn, settings)


def filter_after_watermark(log_df: DataFrame, watermark: int | None) -> DataFrame:
    """Return the rows with `seq` above `watermark`, or all rows if there is no watermark yet."""
    return log_df if watermark is None else log_df.where(col("seq") > watermark)


def max_watermark(*watermarks: int | None) -> int | None:
    """Return the highest watermark, or None if none is set."""
    return max(
        (watermark for watermark in watermarks if watermark is not None), default=None
    )


def prune_state(
    state: DataFrame | None, log_df: DataFrame, key: str
) -> DataFrame | None:
    """Filter a large state table to the rows whose `key` appears in `log_df`.

    This avoids sorting and rewriting inactive keys. A table too small to justify the join is returned unfiltered.
    """
    if state is None or input_bytes(state) <= get_size_limit(
        state.sparkSession, "wholeStateBytes"
    ):
        return state
    return _filter_by_log_keys(state, log_df, key)


def _filter_by_log_keys(
    state: DataFrame, log_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    return state.join(log_df.select(key).distinct(), key, how)
