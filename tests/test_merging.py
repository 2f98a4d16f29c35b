"""Tests that a log-merge batch's cost scales with its own deliveries and that each log stays cheap to read."""

from bisect import bisect_left

import pytest
from pyspark.sql.functions import col, collect_set

from authrisk import Settings
from authrisk.operators import call_order
from authrisk.operators.milestones import AsOfLookup
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming.merging import merge_logs
from authrisk.streaming.runner import drain
from authrisk.streaming.service import LOGS
from tests.made_up import MONDAY, write_input_table, write_input_tables
from tests.running import get_executed_plan


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that merges the given logins, one session event and a heartbeat per log, returning the store."""
    # Synthetic test data.
    logins = [(seq, 1, MONDAY, 5, 0, 5, 0) for seq in range(1, 300)]
    input_dir = write_input_tables(
        tmp_path / "inputs", logins=logins, session_events=[(7, 1, 1, 5, MONDAY)]
    )
    inputs = Inputs(spark, input_dir, landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")

    def merge_batch(batch_no, seqs):
        deliveries = [
            *((seq, "logins") for seq in seqs),
            (7, "session_events"),
            *((max(seqs), log) for log in LOGS),
        ]
        rows = [
            {"seq": seq, "log_name": log, "batch_no": batch_no}
            for seq, log in deliveries
        ]
        write_input_table(
            tmp_path / f"landing/log_deliveries/{batch_no}.parquet",
            "log_deliveries",
            rows,
        )
        drain(merge_logs(inputs, store, Settings()))
        return store

    return merge_batch


def test_late_delivery_does_not_rejoin_full_history(deliver, set_limits, monkeypatch):
    original_delivered_calls = call_order.delivered_calls
    input_row_counts = []

    def spy_delivered_calls(deliveries, logs, known):
        input_row_counts.append(logs["logins"].count() + known.count())
        return original_delivered_calls(deliveries, logs, known)

    deliver(1, range(2, 201))
    set_limits(smallInputBytes=0)
    monkeypatch.setattr(call_order, "delivered_calls", spy_delivered_calls)
    store = deliver(2, [1, 100, 200, 201])
    assert input_row_counts[0] < 20
    assert store.read("late_calls").select("log_name", "seq", "user_id").collect() == [
        ("logins", 1, 1)
    ]
    calls = sorted([*((seq, "logins") for seq in range(2, 202)), (7, "session_events")])
    expected = [(call_no, *call) for call_no, call in enumerate(calls, 1)]
    assert (
        sorted(store.read("calls").select("call_no", "seq", "log_name").collect())
        == expected
    )


def test_each_calls_file_contains_single_log(deliver):
    calls_df = deliver(1, range(1, 20)).read("calls")
    files_df = calls_df.groupBy("_metadata.file_path").agg(
        collect_set("log_name").alias("logs")
    )
    assert {tuple(row.logs) for row in files_df.collect()} == {
        ("logins",),
        ("session_events",),
    }


def test_merge_resumes_from_store_with_mixed_log_files(deliver):
    store = deliver(1, range(1, 10))
    with store.transaction() as txn:
        txn.replace("calls", txn.before.read("calls"))
    calls_df = deliver(2, range(5, 20)).read("calls")
    assert sorted(call.call_no for call in calls_df.collect()) == list(range(1, 21))
    assert dict(calls_df.groupBy("log_name").count().collect()) == {
        "logins": 19,
        "session_events": 1,
    }


@pytest.mark.parametrize("count", [0, 1, 7, 8, 70_000])
def test_as_of_lookup_supports_codegen_and_filtering(spark, count):
    lookup = AsOfLookup(spark.range(count).selectExpr("2 * id AS seq"))
    seqs = [-(2**63), *range(-1, 18), 2 * count - 2, 2 * count - 1, 2**63 - 1]
    input_df = spark.createDataFrame([(seq,) for seq in [*seqs, None]], "seq long")
    actual_df = lookup.count_before(input_df, "passed", col("seq")).where("passed <> 3")
    expected = {(seq, bisect_left(range(0, 2 * count, 2), seq)) for seq in seqs} | {
        (None, 0)
    }
    assert set(actual_df.collect()) == {
        (seq, prior_count) for seq, prior_count in expected if prior_count != 3
    }
    assert "lambdafunction" not in get_executed_plan(actual_df)
