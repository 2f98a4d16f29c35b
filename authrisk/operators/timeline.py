"""Skew-resistant window operations over each key's ordered rows.

Nearly every feature the engine computes for a row depends on earlier rows for the same user, session or IP address.
A plain window would send all rows of a service account through one task. A `Timeline` handles keys in two ways:

* Ordinary keys are shuffled once and processed with a window. A larger log gets more tasks, not larger ones.
* Hot keys, those with more rows than a fair share of one shuffle partition, are split into contiguous slices. Each
  slice is processed independently and then combined with the aggregates of the preceding slices. The sliced rows are
  materialized once in the shared directory, so subsequent scans never reread the log.

Sampling determines the task count, the hot keys and the slice boundaries. It only affects partitioning: every row is
processed, and the result does not depend on the boundaries. Input small enough for a single task is not sampled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from authrisk.operators.hot_keys import (
    KEY_HASH_COLUMN,
    SLICE_COLUMN,
    HotKeys,
    estimate_size_and_hot_keys,
)
from authrisk.runtime import as_column, is_small, partition_by, union_all
from authrisk.schemas import ARRIVAL_ORDER

_RESTARTS = "_restarts"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per slice. Nulls are ignored, and empty input yields null.

    Attributes:
        value: The input column or expression.
        scan: The window function applied to the ordered values.
        summarise: Computes a slice's partial aggregate from each row's value and sort key.
        combine: Merges the result for earlier rows with the result for later rows.
    """

    value: Column | str
    scan: Callable[[str], Column]
    summarise: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum."""
    return RunningAggregate(
        value,
        F.sum,
        lambda name, _: F.sum(name),
        lambda acc, x: coalesce(acc + x, acc, x),
    )


def row_count() -> RunningAggregate:
    """Return a running row count."""
    return total(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(value, F.max, lambda name, _: F.max(name), greatest)


def running_bit_or(value: Column | str) -> RunningAggregate:
    """Return a running bitwise OR."""
    return RunningAggregate(
        value,
        bit_or,
        lambda name, _: bit_or(name),
        lambda acc, x: coalesce(acc.bitwiseOR(x), acc, x),
    )


def running_first(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that keeps the first non-null value."""
    return RunningAggregate(
        value, lambda name: first(name, ignorenulls=True), min_by, coalesce
    )


def running_last(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that keeps the last non-null value."""
    return RunningAggregate(
        value,
        lambda name: last(name, ignorenulls=True),
        max_by,
        lambda acc, x: coalesce(x, acc),
    )


@dataclass(frozen=True)
class Timeline:
    """A log grouped by key and ordered within each group. Build with `Timeline.of`; convert back with `rows`.

    Attributes:
        ordinary: Rows with ordinary keys, partitioned by `group`.
        hot: Rows with hot keys, if any, partitioned by `SLICE_COLUMN`, which numbers their slices in order.
        hot_keys: The detected hot keys.
        group: The grouping columns, starting with `KEY_HASH_COLUMN`.
        order: Columns that order the rows within a group.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    hot_keys: HotKeys | None
    group: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *key: str,
        order: Sequence[str] = ARRIVAL_ORDER,
        sized_by: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from `df`, deduplicating on the key and order columns.

        Args:
            df: The log, scanned up to three times. Rows with equal key and order values must be exact duplicates.
            key: The key columns. In a log ordered by `seq`, each row with a null key forms its own group,
                so such rows share no state and are distributed across all tasks.
            order: Non-null columns that order the rows within a group.
            sized_by: The subset of `df` to sample, if the rest (such as stored state) cannot make a key hot.
        """
        group = (KEY_HASH_COLUMN, *key)
        key_hash = xxhash64(*key)
        if "seq" in order:
            has_null_key = " OR ".join(f"`{name}` IS NULL" for name in key)
            key_hash = coalesce(expr(f"if({has_null_key}, seq, NULL)"), key_hash)
        df = df.withColumn(KEY_HASH_COLUMN, key_hash)
        sized_by = df if sized_by is None else sized_by

        hot = hot_keys = estimated_rows = None
        if not is_small(sized_by):
            estimated_rows, hot_keys = estimate_size_and_hot_keys(
                sized_by.withColumn(KEY_HASH_COLUMN, key_hash).select(*group, *order)
            )
        if hot_keys:
            hot = _drop_adjacent_duplicates(
                hot_keys.slice(df), (SLICE_COLUMN, *group), order
            )
            df = df.where(~hot_keys.includes_row())
        ordinary = _drop_adjacent_duplicates(
            partition_by(df, *group, row_count=estimated_rows), group, order
        )
        return cls(ordinary, hot, hot_keys, group, tuple(order))

    def rows(self) -> DataFrame:
        """Return all rows as a plain DataFrame."""
        return union_all(
            df.drop(KEY_HASH_COLUMN, SLICE_COLUMN, _RESTARTS)
            for df in (self.ordinary, self.hot)
            if df is not None
        )

    def aggregate(self, *columns: Column, by: Sequence[Column | str] = ()) -> DataFrame:
        """Aggregate by `group` and any `by` columns. Only the partial aggregates of hot keys are shuffled again."""
        return self.transform(
            lambda df: df.groupBy(*self.group, *by).agg(*columns)
        ).rows()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply `func` to both ordinary and hot rows. Grouping by `group` within it shuffles only the hot rows."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column | str) -> "Timeline":
        """Keep the rows that meet `condition`."""
        return self.transform(lambda df: df.where(condition))

    def before(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add a column per aggregate, computed over the group's preceding rows, excluding the current row."""
        return self._scan(aggregates, last_row=-1)

    def through(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add a column per aggregate, computed over the group's rows up to and including the current row."""
        return self._scan(aggregates, last_row=Window.currentRow)

    def restart_at(self, condition: Column) -> "Timeline":
        """Start a new group at every row that meets `condition`."""
        numbered = self.through(**{_RESTARTS: total(when(condition, 1).otherwise(0))})
        return replace(numbered, group=(*self.group, _RESTARTS))

    def lookup(self, table: DataFrame) -> "Timeline":
        """Left-join a table that has at most one row per key, without shuffling the log again."""
        key = (
            col(name).cast(self.ordinary.schema[name].dataType)
            for name in self.group[1:]
        )
        table = table.withColumn(KEY_HASH_COLUMN, xxhash64(*key))
        ordinary = self.ordinary.join(table, list(self.group), "left")
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot_key_lookup = broadcast(table.where(self.hot_keys.includes_row()))
        return replace(
            self,
            ordinary=ordinary,
            hot=self.hot.join(hot_key_lookup, list(self.group), "left"),
        )

    def _scan(
        self, aggregates: dict[str, RunningAggregate], last_row: int
    ) -> "Timeline":
        def build_window_columns(*partition_columns: str) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_columns)
                .orderBy(*self.order)
                .rowsBetween(Window.unboundedPreceding, last_row)
            )
            return {
                name: agg.scan(name).over(window) for name, agg in aggregates.items()
            }

        values = {name: as_column(agg.value) for name, agg in aggregates.items()}
        ordinary = self.ordinary.withColumns(values).withColumns(
            build_window_columns(*self.group)
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)

        hot = self.hot.withColumns(values)
        combined = {
            name: agg.combine(col("_carried")[name], col(name))
            for name, agg in aggregates.items()
        }
        hot = (
            hot.withColumns(build_window_columns(SLICE_COLUMN, *self.group))
            .join(
                broadcast(self._carried(hot, aggregates)),
                [*self.group, SLICE_COLUMN],
                "left",
            )
            .withColumns(combined)
            .drop("_carried")
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def _carried(
        self, hot: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the aggregates over all preceding slices of the same group.

        Only one group can continue into a slice, so the result has at most one row per slice.
        """
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        partial_aggregates = hot.groupBy(*self.group, SLICE_COLUMN).agg(
            *(
                agg.summarise(name, when(isnotnull(name), sort_key)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        slice_window = Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggregates = struct(
            *(
                agg.scan(name).over(preceding_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_over = when(row_number().over(slice_window) > 1, prefix_aggregates)
        return partial_aggregates.select(
            *self.group, SLICE_COLUMN, carry_over.alias("_carried")
        ).where("_carried IS NOT NULL")


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Perform an as-of join, adding to `left` the aggregates over strictly earlier `right` rows with the same key.

    The aggregates must read columns that exist only in `right`. See `Timeline.of` for the other arguments.
    """
    unioned = union_all(
        [left.withColumn("_other", lit(False)), right.withColumn("_other", lit(True))]
    )
    timeline = Timeline.of(unioned, key, order=(*order, "_other"))
    return (
        timeline.before(**aggregates)
        .rows()
        .where("NOT _other")
        .select(*left.columns, *aggregates)
    )


def _drop_adjacent_duplicates(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by sorting and comparing adjacent rows. All subsequent windows reuse the sort."""
    window = Window.partitionBy(*group).orderBy(*order)
    lag_columns = {f"_previous_{name}": lag(name).over(window) for name in order}
    is_duplicate = " AND ".join(f"`{name}` <=> `_previous_{name}`" for name in order)
    return df.withColumns(lag_columns).where(f"NOT ({is_duplicate})").drop(*lag_columns)
