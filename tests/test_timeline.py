"""Tests that ordered scans give the same results with and without slicing, and split hot keys across tasks."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from authrisk.operators.milestones import AsOfLookup
from authrisk.operators.timeline import (
    Timeline,
    running_first,
    running_max,
    join_as_of,
    running_last,
    row_count,
    total,
)
from tests.brute_force.basics import Record, group_by
from tests.compare import assert_rows_equal, collect_column
from tests.running import LARGE_INPUT_OVERRIDES, configured, rows_per_task


@pytest.fixture(params=["whole", "sliced"])
def sliced(request, set_limits):
    if request.param == "sliced":
        set_limits(**LARGE_INPUT_OVERRIDES)
    return request.param == "sliced"


@pytest.fixture(scope="module")
def log():
    rng = random.Random(1)
    keys = ["hot"] * 8 + ['also "hot"'] * 5 + [None, None, "a", "b", "c", ""]
    values = [None] * 30 + [-3, 1, 8]
    return [
        Record(
            seq=seq,
            key=rng.choice(keys),
            time=rng.randrange(4),
            value=rng.choice(values),
        )
        for seq in range(600)
    ]


def create_df_with_duplicates(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(records + records[::7]))


@pytest.mark.parametrize("order", [("seq",), ("time", "seq")])
def test_running_aggregates_over_preceding_rows(spark, log, sliced, order):
    timeline = Timeline.of(create_df_with_duplicates(spark, log), "key", order=order)
    assert (timeline.hot is not None) == sliced

    expected = []
    for rows in group_by(
        log, lambda row: row.seq if row.key is None else row.key
    ).values():
        rows.sort(key=lambda row: [row[name] for name in order])
        for index, row in enumerate(rows):
            prior_values = [
                prior_row.value
                for prior_row in rows[:index]
                if prior_row.value is not None
            ]
            agg_values = (
                [
                    sum(prior_values),
                    max(prior_values),
                    prior_values[0],
                    prior_values[-1],
                ]
                if prior_values
                else [None] * 4
            )
            expected.append(
                row(
                    nth=index + 1,
                    **dict(zip(["added", "most", "first", "last"], agg_values)),
                )
            )
    aggregates = {
        "added": total("value"),
        "most": running_max("value"),
        "first": running_first("value"),
        "last": running_last("value"),
    }
    assert_rows_equal(
        timeline.before(**aggregates).through(nth=row_count()).rows(), expected
    )


def test_restart_at_resets_running_count(spark, log, sliced):
    counts, expected = {}, []
    for row in log:
        counts[row.key] = (
            1 if row.value == 8 or row.key is None else counts.get(row.key, 0) + 1
        )
        expected.append(row(nth=counts[row.key]))
    timeline = Timeline.of(create_df_with_duplicates(spark, log), "key").restart_at(
        col("value") == 8
    )
    assert_rows_equal(timeline.through(nth=row_count()).rows(), expected)


def test_lookup_does_not_drop_or_duplicate_rows(spark, log, sliced):
    names_by_key = {"hot": "H", "a": "A", "unused": "U"}
    enriched_timeline = Timeline.of(
        create_df_with_duplicates(spark, log), "key"
    ).lookup(spark.createDataFrame(list(names_by_key.items()), ["key", "name"]))
    assert_rows_equal(
        enriched_timeline.rows(), [row(name=names_by_key.get(row.key)) for row in log]
    )


def test_lookup_matches_keys_of_a_narrower_type(spark):
    timeline = Timeline.of(spark.sql("SELECT 1L AS seq, 7L AS key"), "key")
    assert (
        timeline.lookup(spark.sql("SELECT 7 AS key, 'found' AS name"))
        .rows()
        .first()
        .name
        == "found"
    )


def test_as_of_join_excludes_matches_with_equal_seq(spark):
    left_df = spark.sql("FROM VALUES (1, 5), (1, 6), (2, 7) AS rows(key, seq)")
    right_df = spark.sql(
        "FROM VALUES (1, 2, 'old'), (1, 5, 'new') AS others(key, seq, name)"
    )
    assert collect_column(
        join_as_of(left_df, right_df, "key", name=running_last("name")), "name"
    ) == ["old", "new", None]


@pytest.mark.parametrize("most_listed", [100, 0])
def test_as_of_lookup_counts_distinct_strictly_earlier_rows(
    spark, set_limits, most_listed
):
    set_limits(broadcastRows=most_listed)
    lookup = AsOfLookup(spark.sql("FROM VALUES (4L), (2L), (2L), (5L) AS ticks(seq)"))
    result_df = lookup.count_before(spark.range(1, 7).toDF("seq"), "passed", col("seq"))
    assert collect_column(result_df, "passed") == [0, 0, 1, 1, 2, 3]
    assert (lookup.count(), lookup.last().seq) == (3, 5)


@pytest.mark.parametrize(
    "key, seq, time",
    [
        pytest.param("if(id % 3 = 0, -1, id % 5000)", "id", "id", id="one key"),
        pytest.param("if(id % 3 = 0, NULL, id % 5000)", "id", "id", id="no key"),
        pytest.param(
            "if(id % 3 = 0, -1, id % 5000)", "id", "0", id="one key and one time"
        ),
        pytest.param(
            "if(id % 3 = 0, -1, id % 5000)",
            "if(id % 3 = 0, 0, id)",
            "0",
            id="copies of one row",
        ),
        pytest.param(
            "if(id % 3 = 0, NULL, id % 5000)",
            "if(id % 3 = 0, 0, id)",
            "0",
            id="copies of one keyless row",
        ),
    ],
)
def test_skewed_input_does_not_produce_oversized_partitions(
    spark, set_limits, key, seq, time
):
    size = 300_000
    set_limits(smallInputBytes=0)
    skewed_df = spark.range(0, size, numPartitions=4).selectExpr(
        f"{key} AS key", f"{seq} AS seq", f"{time} AS time"
    )
    timeline = Timeline.of(skewed_df, "key", order=("time", "seq"))
    numbered_df = timeline.through(nth=row_count()).rows()
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        partition_sizes = (
            numbered_df.groupBy(spark_partition_id()).agg(F.count("nth")).collect()
        )
    assert max(count for _, count in partition_sizes) < size / 8 * 1.2
    if seq != "id":
        assert timeline.hot_keys.flooded


def test_hot_key_slice_boundaries_are_deterministic(spark, set_limits):
    set_limits(smallInputBytes=0, hotKeyRows=1000)
    log_df = spark.range(20_000).selectExpr("id AS seq", "1L AS user_id")
    first_boundaries, second_boundaries = (
        Timeline.of(log_df, "user_id").hot_keys.cuts for _ in range(2)
    )
    assert len(first_boundaries) > 8 and first_boundaries == second_boundaries


@pytest.mark.parametrize("size", [20_000, 60_000])
@pytest.mark.parametrize("key", ["id DIV 10", "id % 10"], ids=["many keys", "few keys"])
def test_partition_size_stays_bounded_as_input_grows(spark, set_limits, size, key):
    set_limits(smallInputBytes=0, hotKeyRows=500, taskRows=1000)
    log_df = spark.range(size).selectExpr("id AS seq", f"{key} AS key")
    partition_sizes = rows_per_task(
        Timeline.of(log_df, "key").through(nth=row_count()).rows()
    )
    assert sum(partition_sizes) == size and max(partition_sizes) < 2000
