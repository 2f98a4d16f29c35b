"""Test matching deliveries to log rows and assigning call numbers, with a bounded number of rows per task."""

from authrisk.operators import call_order
from tests.running import rows_per_task


def test_uses_earliest_delivery_and_excludes_known_calls(spark):
    rows = [
        ("a", 1, 3),
        ("a", 1, 2),
        ("a", 1, 2),
        ("a", 1, None),
        ("a", 2, None),
        ("a", 3, 1),
        ("a", None, 1),
    ]
    deliveries_df = spark.createDataFrame(
        [*rows, ("b", 1, 5), ("b", 2, 5)], "log_name string, seq long, batch_no int"
    )
    logs = {
        "a": spark.sql(
            "FROM VALUES (1L, 'w'), (1L, 'w'), (2L, 'x'), (3L, 'y'), (4L, 'z'), (NULL, '') AS a(seq, name)"
        ),
        "b": spark.sql("SELECT 1L AS seq"),
    }
    calls_df = call_order.delivered_calls(
        deliveries_df, logs, known=spark.sql("SELECT 'a' AS log_name, 3L AS seq")
    )
    assert sorted(calls_df.collect()) == [
        ("a", 1, 2, "w"),
        ("a", 2, None, "x"),
        ("b", 1, 5, None),
    ]


def test_delivery_matching_bounds_rows_per_task(spark, set_limits):
    set_limits(smallInputBytes=0, hotKeyRows=500, taskRows=2000)
    log_df = spark.range(30_000).toDF("seq")
    deliveries_df = log_df.selectExpr(
        "'logins' AS log_name", "seq", "int(seq DIV 100) AS batch_no"
    )
    row_counts = rows_per_task(
        call_order.delivered_calls(deliveries_df, {"logins": log_df})
    )
    assert sum(row_counts) == 30_000 and max(row_counts) < 2000


def test_call_numbering_bounds_rows_per_task(spark, set_limits):
    set_limits(taskRows=1000)
    released_df = spark.range(30_000).selectExpr(
        "id", "id DIV 2 - 99 AS seq", "if(id % 2 = 0, 'a', 'b') AS log_name"
    )
    calls_df = call_order.assign_call_numbers(released_df, earlier=7)
    row_counts = rows_per_task(calls_df)
    assert sum(row_counts) == 30_000 and max(row_counts) < 2000
    assert calls_df.where("NOT call_no <=> id + 8").isEmpty()
