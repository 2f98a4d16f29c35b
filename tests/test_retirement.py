"""Idle state is archived in full exactly once, and the remaining state matches a replay."""

import pytest

from authrisk import Settings
from authrisk.cli import JOBS
from authrisk.sources.folder import AppendOnlyFolder
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from tests.compare import assert_rows_equal, collect_column
from tests.made_up import MONDAY, write_input_tables

SECONDS_PER_DAY = 86400
BATCH_TIMESTAMPS = [
    MONDAY + 28 * SECONDS_PER_DAY,
    MONDAY + 28 * SECONDS_PER_DAY,
    MONDAY + 49 * SECONDS_PER_DAY,
]


@pytest.fixture(scope="module")
def snapshots(spark, awkward_dir, tmp_path_factory):
    """Return a store snapshot for each of three runs on the same input: initial, identical rerun, and much later."""
    store = Store(spark, tmp_path_factory.mktemp("retired"))
    run_snapshots = []
    for timestamp in BATCH_TIMESTAMPS:
        JOBS["retire_idle_state"](
            Inputs(spark, awkward_dir), store, Settings(retire_at=timestamp)
        )
        run_snapshots.append(store.snapshot())
    return run_snapshots


@pytest.mark.parametrize("run", range(len(BATCH_TIMESTAMPS)))
def test_state_is_split_between_active_and_archive_tables(
    snapshots, awkward_dir, brute_force, run
):
    snapshot = snapshots[run]
    reference = brute_force(awkward_dir)
    retired_keys = {
        (row.store, row.state_id)
        for row in reference.retire_idle_state(BATCH_TIMESTAMPS[run])
        if row.retired
    }

    def assert_state_split(rows, store_name, key, active_table, archived_df):
        retired_rows = [row for row in rows if (store_name, row[key]) in retired_keys]
        assert retired_rows and (
            len(retired_rows) < len(rows)
            or BATCH_TIMESTAMPS[run] == BATCH_TIMESTAMPS[-1]
        )
        assert_rows_equal(
            snapshot.read(active_table),
            [row for row in rows if (store_name, row[key]) not in retired_keys],
        )
        assert_rows_equal(archived_df.drop("last_active", "retired_at"), retired_rows)

    archived_users_df = snapshot.read("archived_profiles").select("user_id")
    states = list(reference.final_session_state())
    actions = list(reference.resume_recent_events())
    assert_state_split(
        reference.replay_engine_profiles(),
        "profile",
        "user_id",
        "user_profiles",
        archived_users_df,
    )
    assert_state_split(
        states,
        "session",
        "session_id",
        "session_states",
        snapshot.read("archived_sessions"),
    )
    assert_state_split(
        actions,
        "session",
        "session_id",
        "stored_actions",
        snapshot.read("archived_actions"),
    )


def test_restore_recovers_all_archived_profiles(
    spark, snapshots, awkward_dir, brute_force, tmp_path
):
    archive_df = snapshots[-1].read("archived_profiles")
    assert (
        len(set(collect_column(archive_df, "seq")))
        == archive_df.count()
        > snapshots[0].read("archived_profiles").count()
    )
    archive_df.write.parquet(f"{tmp_path}/profile_restores.parquet")
    snapshots[-1].read("user_profiles").write.parquet(
        f"{tmp_path}/user_profiles.parquet"
    )
    store = Store(spark, tmp_path / "store")
    JOBS["restore_profiles"](Inputs(spark, str(tmp_path)), store, Settings())
    assert_rows_equal(
        store.read("user_profiles"), brute_force(awkward_dir).replay_engine_profiles()
    )


def test_activity_persists_across_runs_and_interrupted_run_retires_nothing(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path / "store")
    job = JOBS["retire_idle_state"]
    publish = AppendOnlyFolder.publish
    logins = [
        (1, 1, MONDAY, 5, 0, 5, 0),
        (2, 2, MONDAY - 1, 5, 0, 5, 0),
        (3, 1, MONDAY - 99 * SECONDS_PER_DAY, 5, 0, 5, 0),
    ]
    settings = Settings(
        retire_at=MONDAY + SECONDS_PER_DAY, profile_idle_seconds=SECONDS_PER_DAY
    )

    def fail_before_second_commit(folder, temp_name, name):
        if name == "00000002.json":
            raise OSError("power cut")
        publish(folder, temp_name, name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendOnlyFolder, "publish", fail_before_second_commit)
        job(
            Inputs(spark, write_input_tables(tmp_path / "first", logins=logins[:2])),
            store,
            settings,
        )
    assert (
        store.read("user_profiles").count() == 2
        and store.snapshot().get("archived_profiles") is None
    )

    job(
        Inputs(spark, write_input_tables(tmp_path / "second", logins=logins[2:])),
        store,
        settings,
    )
    assert store.read("user_profiles").select("user_id", "login_count").collect() == [
        (1, 2)
    ]
    assert store.read("archived_profiles").select(
        "seq", "user_id", "last_active"
    ).collect() == [(4, 2, MONDAY - 1)]
