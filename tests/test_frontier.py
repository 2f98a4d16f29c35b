"""Tests for logs arriving at different rates: rows are buffered past the shared frontier or quarantined if out of order."""

import os

import pytest

from authrisk import Settings
from authrisk.cli import JOBS, STREAMS
from authrisk.runtime import union_all
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming.frontier import release_buffered_rows
from authrisk.streaming.merging import CALL_TABLES
from authrisk.streaming.runner import drain
from authrisk.streaming.service import LOGS
from authrisk.streaming.sessions import get_live_user_risk
from tests.brute_force.basics import Record, blank_profile
from tests.brute_force.upkeep import FilteredEngine
from tests.compare import assert_rows_equal, collect_column
from tests.made_up import (
    MONDAY,
    leaf,
    make_model_file,
    pack_profile_record,
    write_input_table,
    write_input_tables,
)
from tests.running import drop_last_checkpoint_commit, run_selected

END_SEQ = 10**5

# Per stream: each log's last `seq` in the first delivery, a function to read the result, and the brute-force method name.
CASES = {
    "swap_models": (
        {"logins": 8000, "model_loads": 2000},
        lambda snapshot: snapshot.read("login_decisions"),
        "score_logins",
    ),
    "track_user_risk": (
        {"session_events": 2000, "decay_ticks": 8000},
        lambda snapshot: get_live_user_risk(snapshot, 0.1),
        "decay_risk",
    ),
    "run_engine": (
        dict(zip(LOGS, [8000, 3000, 2000, END_SEQ, 4000])),
        lambda snapshot: snapshot.read("decisions"),
        "replay_engine_decisions",
    ),
}

LOGINS = [(seq, 1, MONDAY, 5, 0, 5, 0) for seq in (10, 11, 12)]
EARLIER_CALLS = {
    "profile_restores": [(5, pack_profile_record(blank_profile(1)(login_count=100)))],
    "model_loads": [(6, "alarmed")],
}
MODELS = [("alarmed", make_model_file([leaf(0)]))]


@pytest.fixture(scope="module")
def held_back(request, spark, awkward, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("held")

    def run_stream(name):
        folder, cutoffs = root / name, CASES[name][0]
        inputs = Inputs(spark, awkward_dir, landing=f"{folder}/landing")
        store = Store(spark, folder / "store")

        def deliver_and_process(filename, end_seqs):
            for log, end_seq in end_seqs.items():
                write_input_table(
                    folder / "landing" / log / filename,
                    log,
                    [row for row in awkward[log] if row["seq"] <= end_seq],
                )
                inputs.send_heartbeat(log, end_seq)
            drain(STREAMS[name](inputs, store, Settings(hold_back=True)))
            return store.snapshot()

        first_snapshot = deliver_and_process("first.parquet", cutoffs)
        drop_last_checkpoint_commit(folder)
        return first_snapshot, deliver_and_process(
            "all.parquet", dict.fromkeys(cutoffs, END_SEQ)
        )

    return run_selected(request, run_stream)


@pytest.fixture(scope="module")
def in_bounded_batches(request, spark, awkward, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("backlog")

    def run_stream(name):
        folder = root / name
        for log, cutoff in CASES[name][0].items():
            for age, seq_range in enumerate(
                [range(cutoff, END_SEQ), range(-END_SEQ, cutoff)]
            ):
                path = folder / "landing" / log / f"{age}.parquet"
                write_input_table(
                    path, log, [row for row in awkward[log] if row["seq"] in seq_range]
                )
                os.utime(path, (MONDAY - age, MONDAY - age))
        inputs = Inputs(spark, awkward_dir, landing=f"{folder}/landing", batch_bytes=1)
        store = Store(spark, folder)
        drain(STREAMS[name](inputs, store, Settings()))
        return store

    return run_selected(request, run_stream)


@pytest.mark.parametrize("name", CASES)
def test_rows_past_frontier_are_buffered(name, held_back, awkward_dir, brute_force):
    (cutoffs, read_result, method_name), (first_snapshot, _), reference = (
        CASES[name],
        held_back[name].result(),
        brute_force(awkward_dir),
    )
    assert first_snapshot.marks["frontier"] == 2000
    for log, cutoff in cutoffs.items():
        assert_rows_equal(
            first_snapshot.read(f"{log}_held"),
            [row for row in reference.table(log) if 2000 < row.seq <= cutoff],
        )
    past_frontier = [
        row(log_name=log)
        for log in cutoffs
        for row in reference.table(log)
        if row.seq > 2000
    ]
    assert_rows_equal(
        read_result(first_snapshot),
        getattr(FilteredEngine(reference, past_frontier), method_name)(),
    )


@pytest.mark.parametrize("name", CASES)
def test_buffering_and_batch_replay_do_not_change_results(
    name, held_back, awkward_dir, brute_force
):
    (cutoffs, read_result, method_name), (_, final_snapshot), reference = (
        CASES[name],
        held_back[name].result(),
        brute_force(awkward_dir),
    )
    assert_rows_equal(read_result(final_snapshot), getattr(reference, method_name)())
    assert not any(final_snapshot.tables[f"{log}_held"].parts for log in cutoffs)
    if name == "run_engine":
        assert_rows_equal(
            final_snapshot.read("user_profiles"), reference.replay_engine_profiles()
        )


@pytest.mark.parametrize("name", CASES)
def test_multi_log_backlog_is_processed_in_bounded_batches(
    name, in_bounded_batches, awkward_dir, brute_force
):
    (cutoffs, read_result, method_name), store = (
        CASES[name],
        in_bounded_batches[name].result(),
    )
    assert store.snapshot().version == 2 and any(
        store.snapshot(1).tables[f"{log}_held"].parts for log in cutoffs
    )
    assert_rows_equal(
        read_result(store.snapshot()), getattr(brute_force(awkward_dir), method_name)()
    )


def run_service_with_lagging_logs(spark, folder, settings):
    """Process three logins, restart with a late profile restore and model load that precede them, and return the store."""
    input_dir = write_input_tables(
        folder / "input", logins=LOGINS, model_files=MODELS, **EARLIER_CALLS
    )
    inputs = Inputs(spark, input_dir, landing=f"{folder}/landing")
    store = Store(spark, folder / "store")
    write_input_table(folder / "landing/logins/0.parquet", "logins", LOGINS)
    drain(STREAMS["run_engine"](inputs, store, settings))
    for log, rows in EARLIER_CALLS.items():
        write_input_table(folder / f"landing/{log}/0.parquet", log, rows)
    for log in LOGS:
        inputs.send_heartbeat(log, 12)
    drain(STREAMS["run_engine"](inputs, store, settings))
    drop_last_checkpoint_commit(folder)
    drain(STREAMS["run_engine"](inputs, store, settings))
    return store


def test_late_restore_and_model_load_are_applied_in_order_with_buffering(
    spark, tmp_path
):
    store = run_service_with_lagging_logs(spark, tmp_path, Settings(hold_back=True))
    assert store.snapshot(1).read("decisions").isEmpty()
    assert store.read("user_profiles").first().login_count == 103
    assert collect_column(store.read("decisions"), "ml_score") == [1, 1, 1]


def test_late_calls_are_quarantined_without_buffering_and_rescoring_reports_corrections(
    spark, tmp_path
):
    store = run_service_with_lagging_logs(spark, tmp_path, Settings())
    assert store.read("user_profiles").first().login_count == 3
    for log, ((seq, _),) in EARLIER_CALLS.items():
        assert store.read(f"{log}_quarantine").select("seq", "status").collect() == [
            (seq, "out_of_order")
        ]

    version = store.snapshot().version
    corrections_store = Store(spark, tmp_path / "corrected")
    for _ in range(2):
        JOBS["rescore_out_of_order"](
            Inputs(spark, f"{tmp_path}/input", service=store.root),
            corrections_store,
            Settings(),
        )
    actual = sorted(
        corrections_store.read("corrections")
        .select("seq", "live_decision", "decision")
        .collect()
    )
    assert actual == [
        (10, "MFA_REQUIRED", "BLOCK"),
        (11, "ALLOW", "BLOCK"),
        (12, "ALLOW", "BLOCK"),
    ]
    assert store.snapshot().version == version


def get_released_seqs(store, settings, backlogged_logs=(), **seq_ranges):
    """Run one batch with the given `seq` range per log and return the `seq` values released for each log."""
    logs = {
        log: store.spark.range(
            seq_range.start, seq_range.stop, numPartitions=1
        ).selectExpr("id AS seq", "false AS heartbeat")
        for log, seq_range in seq_ranges.items()
    }
    with store.transaction() as txn:
        released = release_buffered_rows(
            txn, logs, settings, lambda log, _: log in backlogged_logs
        )
        return {
            log: sorted({row.seq for row in df.collect()})
            for log, df in released.items()
        }


def test_advancing_frontier_rewrites_only_partially_released_part(spark, tmp_path):
    store = Store(spark, tmp_path)
    settings = Settings(hold_back=True)
    for start_seq in (10, 20, 30):
        # Each batch overlaps the previous one by two rows.
        get_released_seqs(
            store, settings, fast=range(start_seq, start_seq + 12), slow=range(0)
        )
    *earlier_parts, untouched_part = store.snapshot().tables["fast_held"].parts

    assert get_released_seqs(store, settings, fast=range(0), slow=range(25, 26)) == {
        "fast": [*range(10, 26)],
        "slow": [25],
    }
    parts = store.snapshot().tables["fast_held"].parts
    assert (
        len(parts) == 2
        and untouched_part in parts
        and not set(earlier_parts) & set(parts)
    )
    assert sorted(row.seq for row in store.read("fast_held").collect()) == [
        *range(26, 42)
    ]


def test_max_lag_skips_idle_log_but_waits_for_backlogged_log(spark, tmp_path):
    store = Store(spark, tmp_path)
    settings = Settings(most_lag=3)
    assert (
        get_released_seqs(store, settings, ["slow"], fast=range(10, 20), slow=range(0))[
            "fast"
        ]
        == []
    )
    assert get_released_seqs(store, settings, fast=range(0), slow=range(0))["fast"] == [
        *range(10, 17)
    ]
    assert (
        get_released_seqs(
            store, Settings(hold_back=True), fast=range(0), slow=range(5, 6)
        )["fast"]
        == []
    )
    assert (
        store.snapshot().marks["frontier"] == 16
    ), "lifting the limit must not move the frontier back"


def test_failed_log_shipper_does_not_stall_stream_with_max_lag(spark, tmp_path):
    inputs = Inputs(
        spark,
        write_input_tables(tmp_path / "input", model_files=MODELS),
        landing=f"{tmp_path}/landing",
    )
    store = Store(spark, tmp_path / "store")
    settings = Settings(most_lag=1)
    write_input_table(tmp_path / "landing/logins/0.parquet", "logins", LOGINS)
    drain(STREAMS["swap_models"](inputs, store, settings))
    assert collect_column(store.read("login_decisions"), "seq") == [
        10,
        11,
    ] and collect_column(store.read("logins_held"), "seq") == [12]

    drop_last_checkpoint_commit(tmp_path)
    write_input_table(
        tmp_path / "landing/model_loads/0.parquet",
        "model_loads",
        EARLIER_CALLS["model_loads"],
    )
    inputs.send_heartbeat("model_loads", 12)
    drain(STREAMS["swap_models"](inputs, store, settings))
    assert (
        collect_column(store.read("login_decisions"), "seq") == [10, 11, 12]
        and store.read("logins_held").isEmpty()
    )
    assert store.read("model_loads_quarantine").select("seq", "status").collect() == [
        (6, "out_of_order")
    ]


def test_merge_does_not_buffer_calls_beyond_max_lag(
    spark, tmp_path, awkward, awkward_dir, brute_force
):
    inputs = Inputs(spark, awkward_dir, landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")
    reference, max_lag = brute_force(awkward_dir), 256
    for batches in (range(-9, 30), range(30, 999)):
        deliveries = [row for row in awkward["log_deliveries"] if row[2] in batches]
        write_input_table(
            tmp_path / f"landing/log_deliveries/{batches.stop}.parquet",
            "log_deliveries",
            deliveries,
        )
        drain(STREAMS["merge_logs"](inputs, store, Settings(most_lag=max_lag)))
        max_delivered_seq = max(
            store.snapshot().marks[f"{log}_delivered"] for log in LOGS
        )
        assert all(
            seq > max_delivered_seq - max_lag
            for seq in collect_column(store.read("held_calls"), "seq")
        )

    actual_df = union_all(map(store.read, CALL_TABLES))
    assert reference.stream_merge_logs(max_lag) != reference.stream_merge_logs()
    assert_rows_equal(
        actual_df,
        [
            Record(dict.fromkeys(actual_df.columns) | row)
            for row in reference.stream_merge_logs(max_lag)
        ],
    )


def test_batch_job_quarantines_late_restore_but_accepts_session_events_lagging_only_logins(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "store")
    settings = Settings(model_id="alarmed")
    first_batch = {"logins": LOGINS[::2], "model_files": MODELS}
    second_batch = (
        first_batch
        | EARLIER_CALLS
        | {"logins": LOGINS, "session_events": [(7, 1, 1, 5, MONDAY)]}
    )
    for batch_no, tables in enumerate([first_batch, second_batch]):
        JOBS["replay_engine_profiles"](
            Inputs(spark, write_input_tables(tmp_path / str(batch_no), **tables)),
            store,
            settings,
        )
    assert store.read("user_profiles").select(
        "login_count", "current_risk_score"
    ).collect() == [(2, 0.5)]
    assert collect_column(store.read("profile_restores_quarantine"), "status") == [
        "out_of_order"
    ]

    corrections_store = Store(spark, tmp_path / "corrected")
    JOBS["rescore_out_of_order"](
        Inputs(spark, f"{tmp_path}/1", service=store.root), corrections_store, settings
    )
    assert corrections_store.read("corrections").select(
        "seq", "outcome", "ml_score"
    ).collect() == [(11, "recovered", 1)]


def test_call_log_is_append_only_and_feeds_engine(
    spark, tmp_path, awkward, awkward_dir, brute_force
):
    inputs = Inputs(spark, awkward_dir, landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")
    reference = brute_force(awkward_dir)
    # The first two deliveries contain nothing from the slowest log, so no calls are released.
    for batches in (range(-9, 1), range(1, 2), range(2, 30), range(30, 999)):
        deliveries = [row for row in awkward["log_deliveries"] if row[2] in batches]
        write_input_table(
            tmp_path / f"landing/log_deliveries/{batches.stop}.parquet",
            "log_deliveries",
            deliveries,
        )
        drain(STREAMS["run_merged_engine"](inputs, store, Settings()))
        if batches.stop == 30:
            drop_last_checkpoint_commit(tmp_path)

        actual_df = union_all(map(store.read, CALL_TABLES))
        landed_rows = (
            row
            for row in reference.stream_merge_logs()
            if row.landed_batch < batches.stop
        )
        buffered_fields = {"status": "held", "released_batch": None, "call_no": None}
        expected = (
            row(**buffered_fields) if (row.released_batch or 0) >= batches.stop else row
            for row in landed_rows
        )
        assert_rows_equal(
            actual_df,
            [Record(dict.fromkeys(actual_df.columns) | row) for row in expected],
        )

    released_keys = {
        (row.log_name, row.seq) for row in reference.stream_merge_logs() if row.call_no
    }
    log_rows = (row(log_name=log) for log in LOGS for row in reference.table(log))
    filtered_engine = FilteredEngine(
        reference,
        (row for row in log_rows if (row.log_name, row.seq) not in released_keys),
    )
    assert {row.status for row in reference.stream_merge_logs()} == {
        "released",
        "held",
        "out_of_order",
    }
    assert_rows_equal(
        store.read("decisions"), filtered_engine.replay_engine_decisions()
    )
    assert_rows_equal(
        store.read("user_profiles"), filtered_engine.replay_engine_profiles()
    )
