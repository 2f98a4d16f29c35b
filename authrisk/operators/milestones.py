"""As-of lookups against milestones: infrequent global events such as model loads and decay ticks."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, expr, get, isnotnull, lit, struct

from authrisk.functions.search import struct_array_literal, with_lower_bound_index
from authrisk.operators.timeline import join_as_of, running_last, total
from authrisk.runtime import collect_if_small


class AsOfLookup:
    """As-of lookup over a table of events ordered by `seq`. Duplicate events are counted once.

    A small table is inlined and searched without a shuffle. A large one uses an as-of join over one sliced timeline.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        rows = collect_if_small(table)
        self._listed = (
            None if rows is None else sorted(set(rows), key=lambda row: row.seq)
        )

    def count(self) -> int:
        """Return the number of distinct milestones."""
        return (
            self._table.distinct().count()
            if self._listed is None
            else len(self._listed)
        )

    def last(self) -> Row | None:
        """Return the milestone with the highest `seq`, or None if the table is empty."""
        if self._listed is None:
            return self._table.orderBy(desc("seq")).first()
        return self._listed[-1] if self._listed else None

    def count_before(
        self, df: DataFrame, output_col: str, as_of_seq: Column, row_id: str = "seq"
    ) -> DataFrame:
        """Add `output_col` with the number of milestones whose `seq` is below `as_of_seq`. `row_id` identifies rows."""
        return (
            self._place(df, as_of_seq, row_id)
            .drop("_latest")
            .withColumnRenamed("_passed", output_col)
        )

    def latest_before(
        self, df: DataFrame, output_col: str, as_of_seq: Column, row_id: str = "seq"
    ) -> DataFrame:
        """Add `output_col` with the latest milestone whose `seq` is below `as_of_seq`, as a struct, or null if none."""
        return (
            self._place(df, as_of_seq, row_id)
            .drop("_passed")
            .withColumnRenamed("_latest", output_col)
        )

    def _place(self, df: DataFrame, as_of_seq: Column, row_id: str) -> DataFrame:
        if self._listed is not None:
            milestone_array = struct_array_literal(self._listed, self._table.schema)
            matched = with_lower_bound_index(
                df, "_passed", [row.seq for row in self._listed], as_of_seq
            )
            return matched.withColumn(
                "_latest", get(milestone_array, expr("_passed - 1"))
            )

        milestones = self._table.select(
            lit(0).alias("_all"),
            col("seq").alias("_at"),
            expr(f"{2**63 - 1}L").alias(row_id),
            struct("*").alias("_milestone"),
        )
        matched = join_as_of(
            df.withColumns({"_all": lit(0), "_at": as_of_seq}),
            milestones,
            "_all",
            order=("_at", row_id),
            _passed=total(isnotnull("_milestone").cast("int")),
            _latest=running_last("_milestone"),
        )
        return matched.fillna({"_passed": 0}).drop("_all", "_at")
