"""Streams under unreliable delivery: cross-batch duplicates, lag between sources, and batch replay after a restart."""

import math
import os
import random
import time
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from authrisk import Settings
from authrisk.cli import STREAMS
from authrisk.queries import trial
from authrisk.queries.ingestion import report_outcomes
from authrisk.queries.streams import stream_wall_clock_decay
from authrisk.settings import NO_MODEL
from authrisk.sources.folder import AppendOnlyFolder
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming.runner import drain, running
from authrisk.streaming.service import LOGS, serve
from authrisk.streaming.sessions import get_live_user_risk
from tests.brute_force.basics import blank_profile
from tests.compare import assert_rows_equal, collect_column
from tests.made_up import (
    MONDAY,
    leaf,
    make_model_file,
    split,
    write_input_table,
    write_input_tables,
)
from tests.running import configured, drop_last_checkpoint_commit, run_selected

# Stream name -> (last `seq` delivered per log in the first run, output table or reader, brute-force reference method).
CASES = {
    "score_logins": ({"logins": 4000}, "login_decisions", "stream_logins"),
    "swap_models": (
        {"logins": 3000, "model_loads": 5000},
        "login_decisions",
        "stream_model_swap",
    ),
    "limit_rate": ({"logins": 4000}, "marked_requests", "stream_rate_limit"),
    "score_session_events": (
        {"session_events": 4000},
        "session_decisions",
        "stream_session_events",
    ),
    "count_decisions": (
        {"session_events": 4000},
        "hourly_decisions",
        "stream_decision_counts",
    ),
    "expire_sessions": (
        {"session_events": 4000},
        "activity_spells",
        "stream_session_expiry",
    ),
    "upsert_profiles": (
        {"logins": 1000, "session_events": 7000},
        "user_profiles",
        "stream_profile_upserts",
    ),
    "track_user_risk": (
        {"session_events": 2000, "decay_ticks": 9000},
        lambda snapshot: get_live_user_risk(snapshot, 0.1),
        "decay_risk",
    ),
    "ingest_signed_logins": (
        {"signed_records": 4000},
        report_outcomes,
        "stream_signed_ingest",
    ),
    "raise_takeover_alerts": (
        {"logins": 1000, "session_events": 7000},
        "takeover_alerts",
        "stream_takeover_alerts",
    ),
    "run_engine": (dict.fromkeys(LOGS, 4000), "decisions", "replay_engine_decisions"),
}


@pytest.fixture(scope="module")
def after_rough_delivery(request, spark, awkward, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_case(name):
        case_dir, cutoffs = root / name, CASES[name][0]
        store = Store(spark, case_dir / "store")

        def run_stream():
            drain(
                STREAMS[name](
                    Inputs(spark, awkward_dir, landing=f"{case_dir}/landing"),
                    store,
                    Settings(),
                )
            )

        for log, cutoff in cutoffs.items():
            initial_rows = [row for row in awkward[log] if row["seq"] <= cutoff]
            write_input_table(
                case_dir / "landing" / log / "first.parquet", log, initial_rows
            )
        run_stream()
        drop_last_checkpoint_commit(case_dir)
        for log, cutoff in cutoffs.items():
            rows_with_duplicates = [
                row for row in awkward[log] if row["seq"] > cutoff or row["seq"] % 2
            ]
            write_input_table(
                case_dir / "landing" / log / "second.parquet", log, rows_with_duplicates
            )
        run_stream()
        return store.snapshot()

    return run_selected(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_unreliable_delivery_does_not_change_result(
    name, after_rough_delivery, awkward_dir, brute_force
):
    _, output, reference_method = CASES[name]
    snapshot = after_rough_delivery[name].result()
    assert snapshot.version >= 2
    assert_rows_equal(
        output(snapshot) if callable(output) else snapshot.read(output),
        getattr(brute_force(awkward_dir), reference_method)(),
    )


@pytest.mark.parametrize("name", ["run_engine"])
def test_final_service_profiles_match_replay(
    name, after_rough_delivery, awkward_dir, brute_force
):
    snapshot = after_rough_delivery[name].result()
    reference = brute_force(awkward_dir)
    assert_rows_equal(
        snapshot.read("user_profiles"), reference.replay_engine_profiles()
    )
    failed_seqs = [
        load.seq
        for load in reference.table("model_loads")
        if load.model_id not in reference.forests
    ]
    assert collect_column(snapshot.read("failed_model_loads"), "seq") == failed_seqs


def test_backlog_is_processed_in_bounded_batches(
    spark, tmp_path, awkward, awkward_dir, brute_force
):
    for age, seq_range in enumerate([range(4000, 2**63), range(-(2**63), 4000)]):
        path = tmp_path / "landing/session_events" / f"{age}.parquet"
        write_input_table(
            path,
            "session_events",
            [row for row in awkward["session_events"] if row["seq"] in seq_range],
        )
        os.utime(path, (MONDAY - age, MONDAY - age))
    inputs = Inputs(spark, awkward_dir, landing=f"{tmp_path}/landing", batch_bytes=1)
    store = Store(spark, tmp_path / "store")
    drain(STREAMS["score_session_events"](inputs, store, Settings()))
    assert len(list(tmp_path.glob("store/_checkpoints/*/commits/[0-9]*"))) == 2
    assert_rows_equal(
        store.read("session_decisions"),
        brute_force(awkward_dir).stream_session_events(),
    )
    assert STREAMS["ingest_signed_logins"](
        inputs, store, Settings()
    ), "two branches of one log may be limited"


def test_running_stream_ingests_new_files_and_keeps_model_after_corrupt_upload(
    spark, tmp_path
):
    (tmp_path / "models").mkdir()
    inputs = Inputs(
        spark, str(tmp_path), models=f"{tmp_path}/models", landing=f"{tmp_path}/landing"
    )
    store = Store(spark, tmp_path / "store")
    # Upload three files under the same name: a model that scores 1, a corrupt file, and a model that scores 0.
    uploads = [
        make_model_file([leaf(0)]),
        b"made-up damage",
        make_model_file([leaf(1e4)]),
    ]
    with running(
        STREAMS["swap_models"](inputs, store, Settings()), trigger_seconds=0.1
    ) as (query,):
        for index, content in enumerate(uploads):
            (tmp_path / "models/live.isof").write_bytes(content)
            logs = {
                "model_loads": [(10 * index + 1, "live")],
                "logins": [
                    (10 * index + offset, 1, MONDAY, 5, 0, 5, 0) for offset in (0, 2)
                ],
            }
            for log, rows in logs.items():
                write_input_table(tmp_path / "landing" / log / "_draft", log, rows)
                AppendOnlyFolder(spark, tmp_path / "landing" / log).publish(
                    "_draft", f"{index}.parquet"
                )
                # Wait twice: the first call may return based on a listing that started before the file was published.
                query.processAllAvailable()
                query.processAllAvailable()
    assert collect_column(store.read("login_decisions"), "ml_score") == [
        0,
        1,
        1,
        1,
        1,
        0,
    ]
    assert collect_column(store.read("login_decisions"), "login_count") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert store.read("failed_model_loads").select("seq", "reason").collect() == [
        (11, "too_short")
    ]


def test_service_decays_risk_while_idle_and_catches_up_after_downtime(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "input", user_profiles=[blank_profile(1)(current_risk_score=0.5)]
    )
    inputs = Inputs(spark, input_dir, landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")
    settings = Settings(model_id=NO_MODEL, decay_rate=0.5, tick_seconds=100)
    clock_df = inputs.stream("decay_ticks").selectExpr(
        "timestamp_seconds(seq) AS timestamp"
    )

    def compute_risks_at(timestamp):
        write_input_table(
            tmp_path / f"landing/decay_ticks/{timestamp}.parquet",
            "decay_ticks",
            [(timestamp,)],
        )
        drain(serve(inputs, store, settings, clock_df))
        return collect_column(
            store.read("user_profiles"), "current_risk_score", by="user_id"
        )

    assert compute_risks_at(1050) == [0.5]
    assert (compute_risks_at(1099), store.snapshot().version) == ([0.5], 1)
    write_input_table(
        tmp_path / "landing/session_events/export.parquet",
        "session_events",
        [(1, 1, 2, 5, MONDAY)],
    )
    assert compute_risks_at(1100) == [0.25, 0.5]
    assert compute_risks_at(1420) == [0.25 / 8, 0.5 / 8]
    assert (
        store.snapshot().marks["ticks_applied"],
        store.read("decisions").count(),
    ) == (4, 1)


def test_wall_clock_alone_triggers_decayed_snapshot(
    spark, awkward, brute_force, awkward_dir, tmp_path
):
    input_dir = write_input_tables(
        tmp_path, **awkward | {"engine_configs": [("only", None, 0.3, 0.5, 0.25, 3600)]}
    )
    start_time = time.time()
    actual_df = stream_wall_clock_decay(spark, input_dir)
    ticks = actual_df.first().idle_ticks
    assert 1 <= ticks <= time.time() - start_time + 1
    profiles = brute_force(awkward_dir).update_profiles()
    expected_config = {
        "config_id": "only",
        "configured_seconds": 3600,
        "tick_seconds": 1,
    }
    risks = (
        row(start_score=row.current_risk_score, idle_ticks=ticks, **expected_config)
        for row in profiles
    )
    decay_factors = [np.float32(0.75)] * ticks
    assert_rows_equal(
        actual_df,
        [
            row(
                decayed_score=math.prod(
                    decay_factors, start=np.float32(row.start_score)
                )
            )
            for row in risks
        ],
    )


parametrize_live_model = pytest.mark.parametrize(
    "live_tree, promoted",
    [
        pytest.param([leaf(8)], True, id="a blind model is replaced"),
        pytest.param(
            [split(1, 2, 1, 0.5), leaf(12), leaf(1)], False, id="a perfect model stays"
        ),
    ],
)


def run_retraining(spark, base_dir, live_tree, labels, days, settings=Settings()):
    """Run the retraining stream on 600 synthetic logins per day and return the store.

    Logins shift from daytime to nighttime after the first day. Every 20th login is a password-guessing attack.
    """
    rng = random.Random(0)
    store = Store(spark, base_dir / "store")
    tables = {
        "model_files": [("old", make_model_file(live_tree))],
        "model_loads": [(-1, "old")],
        "login_labels": labels,
    }
    inputs = Inputs(
        spark,
        write_input_tables(base_dir / "input", **tables),
        landing=f"{base_dir}/landing",
    )
    for day in range(days):
        timestamps = [
            MONDAY + day * 86400 + hour * 3600
            for hour in (range(0, 5) if day else range(9, 17))
        ]
        logins = [
            (
                seq,
                seq,
                rng.choice(timestamps),
                *rng.choices(range(1000), k=3),
                0 if seq % 20 else 9,
            )
            for seq in range(600 * day, 600 * day + 600)
        ]
        write_input_table(base_dir / f"landing/logins/{day}.parquet", "logins", logins)
        drain(STREAMS["retrain_and_promote"](inputs, store, settings))
    return store


@parametrize_live_model
def test_drift_triggers_retraining_and_promotes_only_better_challenger(
    spark, tmp_path, live_tree, promoted
):
    store = run_retraining(
        spark,
        tmp_path,
        live_tree,
        [(seq, seq, seq % 20 == 0) for seq in range(0, 1800, 8)],
        days=3,
    )
    baseline_check, drift_check, final_check = sorted(
        store.read("model_checks").collect()
    )
    assert baseline_check.challenger_id is None and final_check.challenger_id is None
    assert drift_check.drift > 1 > 0.1 > final_check.drift
    assert (drift_check.attacks, drift_check.genuine, drift_check.promoted) == (
        15,
        60,
        promoted,
    )
    assert drift_check.challenger_auc > 0.9
    final_model_id = drift_check.challenger_id if promoted else "old"
    assert (
        collect_column(store.read("login_decisions"), "model_id")
        == ["old"] * 1200 + [final_model_id] * 600
    )


@parametrize_live_model
def test_challenger_evaluation_is_deferred_until_late_labels_arrive(
    spark, tmp_path, live_tree, promoted
):
    next_midnights = {
        seq: MONDAY + (seq // 600 + 1) * 86400 for seq in range(0, 2400, 8)
    }
    labels = [
        (seq, seq, seq % 20 == 0, datetime.fromtimestamp(ts, UTC))
        for seq, ts in next_midnights.items()
    ]
    store = run_retraining(spark, tmp_path, live_tree, labels, days=4)
    _, deferred_check, decided_check, final_check = sorted(
        store.read("model_checks").collect()
    )
    assert (
        deferred_check.outcome,
        deferred_check.reason,
        deferred_check.attacks,
        deferred_check.genuine,
    ) == ("deferred", "too_few_verdicts", 0, 0)
    assert (
        decided_check.challenger_id,
        decided_check.attacks,
        decided_check.promoted,
    ) == (deferred_check.challenger_id, 15, promoted)
    assert decided_check.drift > 1 > 0.1 > final_check.drift
    final_model_id = decided_check.challenger_id if promoted else "old"
    assert (
        collect_column(store.read("login_decisions"), "model_id")
        == ["old"] * 1800 + [final_model_id] * 600
    )


def test_model_check_is_deferred_until_enough_logins_arrive(spark, tmp_path):
    checks_df = run_retraining(
        spark, tmp_path, [leaf(8)], [], 2, Settings(least_logins=1000)
    ).read("model_checks")
    actual = sorted(checks_df.select("login_count", "outcome", "reason").collect())
    assert actual == [(600, "deferred", "too_few_logins"), (1200, "steady", None)]


def test_single_future_dated_login_does_not_distort_label_cutoff(spark, tmp_path):
    settings = Settings(least_logins=1000)
    store = run_retraining(spark, tmp_path, [leaf(8)], [], 1, settings)
    write_input_table(
        tmp_path / "landing/logins/future.parquet",
        "logins",
        [(600, 1, 2**32 - 1, 5, 0, 5, 0)],
    )
    inputs = Inputs(spark, f"{tmp_path}/input", landing=f"{tmp_path}/landing")
    drain(STREAMS["retrain_and_promote"](inputs, store, settings))
    first_cutoff, second_cutoff = collect_column(
        store.read("model_checks"), "verdicts_until", by="last_seq"
    )
    assert MONDAY < first_cutoff <= second_cutoff < MONDAY + 86400


def test_out_of_order_row_is_quarantined_and_duplicate_is_ignored(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path), landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")
    for batch_id, seqs in enumerate([[1, 9], [5, 9, 12]]):
        logins = [(seq, 1, MONDAY, 5, 0, 5, 0) for seq in seqs]
        write_input_table(
            tmp_path / f"landing/logins/{batch_id}.parquet", "logins", logins
        )
        drain(STREAMS["limit_rate"](inputs, store, Settings()))
    drop_last_checkpoint_commit(tmp_path)
    drain(STREAMS["limit_rate"](inputs, store, Settings()))
    assert collect_column(store.read("marked_requests"), "seq") == [1, 9, 12]
    assert store.read("logins_quarantine").select("seq", "status").collect() == [
        (5, "out_of_order")
    ]


def test_stream_fails_on_file_with_missing_column(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, str(tmp_path), landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")
    write_input_table(
        tmp_path / "landing/logins/complete.parquet",
        "logins",
        [(1, 1, MONDAY, 5, 0, 5, 0)],
    )
    incomplete_table = pq.read_table(f"{awkward_dir}/logins.parquet").drop_columns(
        "user_id"
    )
    pq.write_table(incomplete_table, tmp_path / "landing/logins/other.parquet")
    with pytest.raises(
        StreamingQueryException, match="other.parquet lacks the columns user_id"
    ):
        drain(STREAMS["limit_rate"](inputs, store, Settings()))
    assert store.snapshot().version == 0


def test_alerts_use_only_committed_logins_and_do_not_modify_session_conf(
    spark, tmp_path, monkeypatch
):
    inputs = Inputs(spark, str(tmp_path), landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")
    write_input_table(
        tmp_path / "landing/logins/0.parquet", "logins", [(1, 1, MONDAY, 5, 0, 5, 0)]
    )
    write_input_table(
        tmp_path / "landing/session_events/0.parquet",
        "session_events",
        [(2, 1, 1, 5, MONDAY)],
    )
    uncommitted_df = spark.sql(
        f"SELECT 0L AS login_seq, 1L AS user_id, {MONDAY}L AS login_time"
    )
    uncommitted_df.write.parquet(
        f"{store.root}/novelty/new_device_logins/00000001-interrupted"
    )
    modified_confs = []
    original_set = type(spark.conf).set
    monkeypatch.setattr(
        type(spark.conf),
        "set",
        lambda conf, *args: modified_confs.append(conf) or original_set(conf, *args),
    )

    drain(STREAMS["raise_takeover_alerts"](inputs, store, Settings(state_partitions=2)))
    assert collect_column(
        store.read("takeover_alerts"), "login_seq", by="event_seq"
    ) == [1]
    assert len(list(tmp_path.glob("store/_checkpoints/alerts/state/0/[0-9]*"))) == 2
    assert modified_confs and spark.conf not in modified_confs


def test_backfill_state_partitions_grow_at_most_with_sqrt_of_input_size(
    spark, sample_dir, monkeypatch
):
    partition_counts = []
    monkeypatch.setattr(
        trial,
        "backfill",
        lambda *args: partition_counts.append(args[4].state_partitions),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 2000}):
        for size in (1000, 2**35, 2**37):
            monkeypatch.setattr(trial, "input_bytes", lambda _, size=size: size)
            trial.run_stream(
                STREAMS["raise_takeover_alerts"],
                spark,
                sample_dir,
                ["logins", "session_events"],
            )
    small_input_count, large_input_count, quadrupled_input_count = partition_counts
    assert (
        small_input_count == 1
        and large_input_count < quadrupled_input_count <= 2 * large_input_count
    )
