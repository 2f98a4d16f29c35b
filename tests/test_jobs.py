"""Tests for batch jobs: incremental loads, reruns and interrupted runs must match a single clean run."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from authrisk import Bucket, Settings
from authrisk.analytics.capacity import state_capacity_sizing
from authrisk.cli import JOBS
from authrisk.functions.profile_records import decode_profile
from authrisk.operators.sessions import score_session_events
from authrisk.queries.index import discover_queries
from authrisk.sources.folder import AppendOnlyFolder
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from tests.brute_force.basics import blank_profile, to_signed_int64
from tests.compare import assert_rows_equal, collect_column
from tests.made_up import (
    MONDAY,
    leaf,
    make_model_file,
    pack_profile_record,
    split,
    write_input_table,
    write_input_tables,
)
from tests.running import override_limits, run_selected

# For each job that resumes from stored state: its output tables and their expected brute-force results.
INCREMENTAL_JOBS = {
    "ingest_logins": {"logins": lambda reference: reference.logins},
    "ingest_session_events": {
        "session_events": lambda reference: reference.events,
        "session_events_quarantine": lambda reference: [
            row for row in reference.ingest_session_events() if not row.event_day
        ],
    },
    "ingest_signed_logins": {
        "logins": lambda reference: [
            row for row in reference.ingest_signed_logins() if row.status == "accepted"
        ],
        "signed_records_quarantine": lambda reference: [
            row for row in reference.ingest_signed_logins() if row.status != "accepted"
        ],
    },
    "rate_limit": {"marked_requests": lambda reference: reference.rate_limit()},
    "resume_rate_limit": {
        "marked_requests": lambda reference: reference.resume_rate_limit()
    },
    "resume_recent_events": {
        "stored_actions": lambda reference: reference.resume_recent_events()
    },
    "correlate_incidents": {
        "incidents": lambda reference: reference.correlate_incidents()
    },
    "guarded_login_scoring": {
        "guarded_decisions": lambda reference: reference.guarded_login_scoring()
    },
    "score_logins": {"login_decisions": lambda reference: reference.score_logins()},
    "resume_login_scoring": {
        "login_decisions": lambda reference: reference.resume_login_scoring()
    },
    "resume_session_scoring": {
        "session_decisions": lambda reference: reference.resume_session_scoring(),
        "session_states": lambda reference: reference.final_session_state(),
    },
    "update_session_states": {
        "session_states": lambda reference: reference.final_session_state()
    },
    "update_profiles": {"user_profiles": lambda reference: reference.update_profiles()},
    "restore_profiles": {
        "user_profiles": lambda reference: reference.restore_profiles()
    },
    "decay_risk": {"user_risk": lambda reference: reference.decay_risk()},
    "user_risk_history": {
        "risk_periods": lambda reference: reference.user_risk_history()
    },
    "daily_decision_report": {
        "daily_decisions": lambda reference: reference.daily_decision_report()
    },
    "replay_engine_decisions": {
        "decisions": lambda reference: reference.replay_engine_decisions(),
        "session_states": lambda reference: reference.final_session_state(),
    },
}


def filter_up_to_seq(tables, last_seq):
    return {
        name: [row for row in rows if "seq" not in row or row["seq"] <= last_seq]
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def in_instalments(request, spark, awkward, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("instalments")
    first_half_dir = write_input_tables(
        root / "input", **filter_up_to_seq(awkward, 4321)
    )

    def run_job(name):
        store = Store(spark, root / name)
        settings = (
            Settings(bucket=Bucket(3, 0.1))
            if name == "resume_rate_limit"
            else Settings()
        )
        for input_dir in (first_half_dir, awkward_dir, awkward_dir):
            JOBS[name](Inputs(spark, input_dir), store, settings)
        return store

    with override_limits(spark, wholeStateBytes=0):
        return run_selected(request, run_job)


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_runs_and_rerun_match_single_run(
    name, in_instalments, awkward_dir, brute_force
):
    for table, get_expected in INCREMENTAL_JOBS[name].items():
        assert_rows_equal(
            in_instalments[name].result().read(table),
            get_expected(brute_force(awkward_dir)),
        )


@pytest.mark.parametrize("name", ["replay_engine_profiles", "replay_engine_decisions"])
def test_ticks_and_restores_are_applied_exactly_once(
    name, in_instalments, awkward_dir, brute_force
):
    profiles_df = in_instalments[name].result().read("user_profiles")
    assert_rows_equal(profiles_df, brute_force(awkward_dir).replay_engine_profiles())


def test_interrupted_run_preserves_snapshot_and_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    logins = [(seq, 1, MONDAY, 5, 0, 5, 0) for seq in range(4)]
    store = Store(spark, tmp_path / "store")
    job = JOBS["resume_login_scoring"]
    job(
        Inputs(spark, write_input_tables(tmp_path / "first", logins=logins[:2])),
        store,
        Settings(),
    )

    def fail_publish(*_):
        raise OSError("power cut")

    next_inputs = Inputs(
        spark, write_input_tables(tmp_path / "second", logins=logins[1:])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendOnlyFolder, "publish", fail_publish)
        job(next_inputs, store, Settings())
    assert store.read("user_profiles").first().login_count == 2
    job(next_inputs, store, Settings())
    assert collect_column(store.read("login_decisions"), "login_count") == [1, 2, 3, 4]
    assert store.snapshot().marks == {"logins": 3}
    assert store.snapshot(1).read("user_profiles").first().login_count == 2


def test_files_may_be_ingested_out_of_order(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    for name, seqs in [("later", [5, 6]), ("earlier", [1, 5])]:
        input_dir = write_input_tables(
            tmp_path / name, logins=[(seq, 1, MONDAY, 5, 0, 5, 0) for seq in seqs]
        )
        JOBS["ingest_logins"](Inputs(spark, input_dir), store, Settings())
    assert collect_column(store.read("logins"), "seq") == [1, 5, 6]


def test_rejects_log_missing_required_column(spark, awkward_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{awkward_dir}/logins.parquet").drop_columns("user_id"),
        tmp_path / "logins.parquet",
    )
    with pytest.raises(ValueError, match="user_id"):
        JOBS["ingest_logins"](
            Inputs(spark, str(tmp_path)), Store(spark, tmp_path / "store"), Settings()
        )


@pytest.mark.parametrize("log", ["logins", "session_events"])
@pytest.mark.parametrize("incomplete", ["a", "z"])
def test_rejects_any_file_missing_required_column(
    spark, awkward_dir, tmp_path, log, incomplete
):
    arrow_table = pq.read_table(f"{awkward_dir}/{log}.parquet")
    log_dir = tmp_path / f"{log}.parquet"
    log_dir.mkdir()
    pq.write_table(arrow_table, log_dir / "m.parquet")
    pq.write_table(
        arrow_table.drop_columns("user_id"), log_dir / f"{incomplete}.parquet"
    )
    with pytest.raises(
        ValueError, match=f"{incomplete}.parquet lacks the columns user_id"
    ):
        JOBS[f"ingest_{log}"](
            Inputs(spark, str(tmp_path)), Store(spark, tmp_path / "store"), Settings()
        )


def test_new_row_below_watermark_is_quarantined_once_and_duplicates_are_ignored(
    spark, tmp_path
):
    inputs = Inputs(spark, str(tmp_path))
    store = Store(spark, tmp_path / "store")
    for batch_no, seqs in enumerate([[1, 9], [5, 5, 9, 12], [5]]):
        events = [(seq, 1, 1, 5, MONDAY) for seq in seqs]
        write_input_table(
            tmp_path / f"session_events.parquet/{batch_no}.parquet",
            "session_events",
            events,
        )
        new_df, _ = inputs.read_new(
            "session_events", store.snapshot().get("session_events_files")
        )
        assert collect_column(new_df, "seq") == seqs
        JOBS["resume_session_scoring"](inputs, store, Settings())
    assert collect_column(store.read("session_decisions"), "seq") == [1, 9, 12]
    quarantined_df = store.read("session_events_quarantine").select(
        "seq", "event_type", "status"
    )
    assert quarantined_df.collect() == [(5, "DATA_EXPORT", "out_of_order")]
    JOBS["resume_session_scoring"](inputs, store, Settings())
    assert store.snapshot().version == 3


@pytest.mark.parametrize("whole_state_bytes", [0, 2**30])
def test_changed_profiles_are_independent_of_store_size(
    spark, set_limits, awkward_dir, brute_force, tmp_path, whole_state_bytes
):
    set_limits(wholeStateBytes=whole_state_bytes)
    JOBS["update_profiles"](
        Inputs(spark, awkward_dir), Store(spark, tmp_path), Settings()
    )
    changed_profiles = [
        row
        for row in brute_force(awkward_dir).update_profiles()
        if row.merge_action != "kept"
    ]
    assert_rows_equal(Store(spark, tmp_path).read("merged_profiles"), changed_profiles)


@pytest.mark.parametrize(
    "query",
    ["replay_engine_decisions", "replay_engine_profiles", "audit_profile_restores"],
)
def test_restored_login_count_supports_full_uint64_range(
    spark, tmp_path, brute_force, query
):
    counts = [2**63 - 1, 2**63, 2**64 - 1]
    restores = [
        (
            user_id,
            pack_profile_record(blank_profile(user_id)(login_count=to_signed_int64(n))),
        )
        for user_id, n in enumerate(counts * 2)
    ]
    input_dir = write_input_tables(
        tmp_path,
        profile_restores=restores
        + [(100 + seq, record) for seq, record in restores[:3]],
        logins=[(seq, seq % 6, MONDAY + 3600, 5, 0, 5, 0) for seq in range(10, 16)],
        model_files=[
            ("by count", make_model_file([split(1, 2, 5, 1e9), leaf(1), leaf(9)]))
        ],
        model_loads=[(-1, "by count")],
    )
    assert_rows_equal(
        discover_queries()[query](spark, input_dir),
        getattr(brute_force(input_dir), query)(),
    )


def test_score_explanations_use_exact_median_for_large_feature_values(
    spark, tmp_path, brute_force
):
    input_dir = write_input_tables(
        tmp_path,
        logins=[(seq, 1, MONDAY, 5, 0, 5, 0) for seq in range(5000)],
        model_files=[
            ("by count", make_model_file([split(1, 2, 5, 15), leaf(1), leaf(12)]))
        ],
        model_loads=[(-1, "by count")],
    )
    explanations = discover_queries()["explain_model_scores"](
        spark, input_dir
    ).toArrow()
    assert_rows_equal(explanations, brute_force(input_dir).explain_model_scores())
    assert explanations["main_feature"].to_pylist() == ["f_count"] * 1499


def test_capacity_limited_scorers_reject_ids_in_arrival_order(
    spark, awkward_dir, brute_force
):
    inputs = Inputs(spark, awkward_dir)
    slot_counts = (1, 4, 30, 200)
    actual_df = state_capacity_sizing(
        inputs.logins, score_session_events(inputs.events), slot_counts
    )
    assert_rows_equal(
        actual_df, brute_force(awkward_dir).state_capacity_sizing(slot_counts)
    )


def test_exports_include_only_requested_users(
    spark, awkward_dir, brute_force, tmp_path
):
    requests = {
        "user_id": [100, 100, 100, 424242],
        "request_seq": [None, 4000, 4000, None],
    }
    pq.write_table(pa.table(requests), tmp_path / "requests")
    inputs = Inputs(spark, awkward_dir, requests=f"{tmp_path}/requests")
    store = Store(spark, tmp_path / "store")
    for job in ("export_profiles", "export_profiles_as_of"):
        JOBS[job](inputs, store, Settings())
    assert collect_column(store.read("profile_records"), "is_stored", by="user_id") == [
        True,
        False,
    ]
    reference = brute_force(awkward_dir)
    final_profile = reference.profile_from(100, bool)
    as_of_profile = reference.profile_from(100, lambda row: row.seq < 4000)
    decoded_df = store.read("profiles_as_of").select(
        decode_profile("profile_bytes").alias("profile")
    )
    assert_rows_equal(
        decoded_df.select("profile.*"),
        [final_profile, as_of_profile, blank_profile(424242)],
    )


def test_repairs_can_be_applied_as_restores(spark, awkward_dir, brute_force, tmp_path):
    repairs_store = Store(spark, tmp_path / "repairs")
    store = Store(spark, tmp_path / "store")
    JOBS["repair_poisoned_profiles"](
        Inputs(spark, awkward_dir), repairs_store, Settings()
    )
    repairs_store.read("profile_restores").write.parquet(
        f"{tmp_path}/profile_restores.parquet"
    )
    JOBS["restore_profiles"](Inputs(spark, str(tmp_path)), store, Settings())
    assert_rows_equal(
        store.read("user_profiles"), brute_force(awkward_dir).repair_poisoned_profiles()
    )


def test_late_row_rewrites_only_its_day_partition(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    events = [(seq, 1, 1, 1, MONDAY + day * 86400) for seq, day in enumerate([0, 1, 0])]
    for num_events in (2, 3):
        input_dir = write_input_tables(
            tmp_path / str(num_events), session_events=events[:num_events]
        )
        JOBS["daily_decision_report"](Inputs(spark, input_dir), store, Settings())
    assert collect_column(
        store.read("daily_decisions"), "row_count", by="event_day"
    ) == [2, 1]
    last_part = store.snapshot().tables["daily_decisions"].parts[-1]
    assert pq.read_table(tmp_path / "store/daily_decisions" / last_part)[
        "row_count"
    ].to_pylist() == [2]
    decision_parts = [
        tmp_path / "store/decisions" / part
        for part in store.snapshot().tables["decisions"].parts
    ]
    assert [len(list(part.glob("event_day=*"))) for part in decision_parts] == [2, 1]


def test_reimporting_model_replaces_only_its_nodes(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    uploads = [
        [
            ("a", make_model_file([leaf(1)], [leaf(2)])),
            ("b", make_model_file([leaf(3)])),
        ],
        [("a", make_model_file([leaf(4)])), ("c", b"")],
    ]
    for batch_no, files in enumerate(uploads):
        JOBS["import_forests"](
            Inputs(
                spark, write_input_tables(tmp_path / str(batch_no), model_files=files)
            ),
            store,
            Settings(),
        )
    assert collect_column(store.read("forest_nodes"), "path_length", by="model_id") == [
        4,
        3,
    ]
    assert store.read("rejected_models").collect() == [("c", "too_short")]


def test_failed_model_loads_and_invalid_configs_are_reported_with_reasons(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path)
    for job in ("model_as_of", "policy_replay"):
        JOBS[job](Inputs(spark, awkward_dir), store, Settings())
    assert dict(
        store.read("failed_model_loads").select("model_id", "reason").collect()
    ) == {
        "looping": "bad_nodes",
        None: "no_model_named",
        "FIRST": "unknown_model",
        "missing": "too_short",
    }
    rejection_reasons = dict(
        store.read("rejected_configs").select("config_id", "threshold_fault").collect()
    )
    assert rejection_reasons == {
        "swapped": "thresholds_swapped",
        "not a number": "threshold_out_of_range",
    }


def test_exported_records_restore_bit_for_bit(spark, awkward_dir, tmp_path):
    store = Store(spark, tmp_path)
    JOBS["export_profiles"](Inputs(spark, awkward_dir), store, Settings())
    records_df = store.read("profile_records")
    restored_df = records_df.select(
        decode_profile("profile_bytes").alias("profile")
    ).select("profile.*")
    assert sorted(map(repr, restored_df.collect())) == sorted(
        map(repr, store.read("user_profiles").collect())
    )
