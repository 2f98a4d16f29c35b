"""Large state tables are hash-bucketed by key, and a batch reads and writes only the buckets for its keys."""

from pathlib import Path

import pytest

from authrisk import Settings
from authrisk.cli import JOBS, STREAMS
from authrisk.sources import store as store_module
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import BUCKET_COLUMN, Store
from authrisk.streaming.runner import drain
from tests.compare import assert_rows_equal
from tests.made_up import (
    MONDAY,
    make_signed_record,
    write_input_table,
    write_input_tables,
)
from tests.running import configured


def login(seq, key):
    return seq, key, MONDAY + seq // 1000, 7919 * key, key, 5, 0


def action(seq, key):
    return seq, key, 1, seq % 7, MONDAY + seq // 1000


def get_bucket_folders(df):
    return {Path(file).parent.name for file in df.inputFiles()}


def corrupt_other_buckets(snapshot, table, target_bucket):
    files = Path(snapshot.root).glob(f"{table}/*/*/*.parquet")
    other_files = [
        file for file in files if file.parent.name != f"{BUCKET_COLUMN}={target_bucket}"
    ]
    assert len(other_files) >= 3
    original_contents = {file: file.read_bytes() for file in other_files}
    for file in other_files:
        file.write_bytes(b"made-up damage, which would stop any reader")
    return original_contents


def get_changed_buckets(before, after, table):
    histories = zip(
        before.tables[table].buckets, after.tables[table].buckets, strict=True
    )
    return [bucket for bucket, (old, new) in enumerate(histories) if old != new]


def create_key_value_df(spark, keys, value):
    return spark.createDataFrame(
        [(key, value) for key in keys], "key long, value string"
    ).coalesce(1)


@pytest.mark.parametrize(
    "stream, log, row, state, result, truth",
    [
        (
            "score_logins",
            "logins",
            login,
            "user_profiles",
            "login_decisions",
            "stream_logins",
        ),
        (
            "limit_rate",
            "logins",
            login,
            "token_buckets",
            "marked_requests",
            "stream_rate_limit",
        ),
        (
            "score_session_events",
            "session_events",
            action,
            "session_states",
            "session_decisions",
            "stream_session_events",
        ),
    ],
)
def test_single_key_batch_reads_and_writes_one_bucket(
    spark, set_limits, tmp_path, brute_force, stream, log, row, state, result, truth
):
    set_limits(wholeStateBytes=0)
    batches = [
        [row(key, key) for key in range(200)],
        [row(1000 + key, key) for key in range(50)],
        [row(2002, 7)],
    ]
    input_dir = write_input_tables(
        tmp_path / "input", **{log: [record for batch in batches for record in batch]}
    )
    inputs = Inputs(spark, input_dir, landing=f"{tmp_path}/landing")
    store = Store(spark, tmp_path / "store")

    def process_batch(batch_id):
        write_input_table(
            tmp_path / f"landing/{log}/{batch_id}.parquet", log, batches[batch_id]
        )
        drain(STREAMS[stream](inputs, store, Settings()))
        return store.snapshot()

    process_batch(0)
    before = process_batch(1)
    (target_bucket,) = before.buckets_of(
        state, spark.sql(f"SELECT 7 AS {before.tables[state].key[0]}")
    )
    corrupt_other_buckets(before, state, target_bucket)

    after = process_batch(2)
    assert_rows_equal(after.read(result), getattr(brute_force(input_dir), truth)())
    assert get_changed_buckets(before, after, state) == [target_bucket]


@pytest.mark.parametrize(
    "job, history, truth",
    [
        (
            lambda *args: drain(STREAMS["expire_sessions"](*args)),
            "activity_spells",
            "stream_session_expiry",
        ),
        (JOBS["user_risk_history"], "risk_periods", "user_risk_history"),
    ],
)
def test_history_update_uses_only_the_bucket_for_its_key(
    spark, set_limits, tmp_path, brute_force, job, history, truth
):
    set_limits(wholeStateBytes=0)
    batch_keys = [[*range(1, 100), *range(1, 100)], range(1, 50), [7, 7]]
    landing_dir = f"{tmp_path}/landing"
    store = Store(spark, tmp_path / "store")
    events = []

    def process_batch(batch_id):
        batch = [
            (seq, key, key, seq % 7, MONDAY + 20 * seq)
            for seq, key in enumerate(batch_keys[batch_id], len(events))
        ]
        events.extend(batch)
        write_input_table(
            f"{landing_dir}/session_events/{batch_id}.parquet", "session_events", batch
        )
        input_dir = write_input_tables(
            tmp_path / f"input{batch_id}", session_events=events
        )
        job(Inputs(spark, input_dir, landing=landing_dir), store, Settings())
        return store.snapshot()

    process_batch(0)
    before = process_batch(1)
    (target_bucket,) = before.buckets_of(
        history, spark.sql(f"SELECT 7 AS {before.tables[history].key[0]}")
    )
    original_contents = corrupt_other_buckets(before, history, target_bucket)
    after = process_batch(2)
    assert get_changed_buckets(before, after, history) == [target_bucket]

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_rows_equal(
        after.read(history), getattr(brute_force(f"{tmp_path}/input2"), truth)()
    )


def test_replay_detection_reads_one_ledger_bucket(spark, set_limits, tmp_path, awkward):
    set_limits(wholeStateBytes=0)
    store = Store(spark, tmp_path / "store")

    def process_batch(first_seq, report_ids):
        # These synthetic payloads are correctly signed but contain no login.
        records = [
            make_signed_record(seq, b"report %d" % report_id)
            for seq, report_id in enumerate(report_ids, first_seq)
        ]
        input_dir = write_input_tables(
            tmp_path / str(first_seq),
            signed_records=records,
            signing_keys=awkward["signing_keys"],
        )
        JOBS["ingest_signed_logins"](Inputs(spark, input_dir), store, Settings())
        return store.snapshot()

    process_batch(0, range(100))
    before = process_batch(100, range(99, 120))
    assert before.read("report_ledger").count() == 120
    (target_bucket,) = before.buckets_of(
        "report_ledger", before.read("report_ledger").where("seq = 7")
    )
    corrupt_other_buckets(before, "report_ledger", target_bucket)
    after = process_batch(200, [7])
    replayed_df = after.read("signed_records_quarantine").where("status = 'replayed'")
    assert sorted(record.seq for record in replayed_df.collect()) == [100, 200]
    assert get_changed_buckets(before, after, "report_ledger") == [target_bucket]


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    store = Store(spark, tmp_path)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 7L) AS key", "xxhash64(id) AS seq"
    )
    with configured(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ), store.transaction() as txn:
        txn.lay_out("table", skewed_df, ["key", "seq"], 4)
    snapshot = store.snapshot()
    assert (
        len(
            snapshot.read(
                "table", snapshot.buckets_of("table", skewed_df.where("key = 7"))
            ).inputFiles()
        )
        > 2
    )
    assert snapshot.read("table").count() == 60_000


def test_bucket_count_increases_as_state_grows(
    spark, set_limits, tmp_path, brute_force
):
    set_limits(wholeStateBytes=0, stateBucketBytes=4096)
    inputs, store, events, bucket_counts = (
        Inputs(spark, f"{tmp_path}/input"),
        Store(spark, tmp_path / "store"),
        [],
        [],
    )
    for batch_size in (20, 9000, 20):
        batch = [
            action(seq, seq * 2654435761 % 2**40)
            for seq in range(len(events), len(events) + batch_size)
        ]
        write_input_table(
            tmp_path / f"input/session_events.parquet/{len(events)}.parquet",
            "session_events",
            batch,
        )
        JOBS["update_session_states"](inputs, store, Settings())
        events += batch
        bucket_counts.append(len(store.snapshot().tables["session_states"].buckets))
    assert bucket_counts[0] == bucket_counts[1] == 4 and bucket_counts[2] >= 16
    reference = brute_force(
        write_input_tables(tmp_path / "whole", session_events=events)
    )
    assert_rows_equal(store.read("session_states"), reference.final_session_state())


def test_upsert_compacts_only_buckets_over_part_limit_and_compaction_preserves_bucketing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_UPSERT_PARTS", 3)
    store = Store(spark, tmp_path)
    expected = dict.fromkeys(range(100), "old")
    with store.transaction() as txn:
        txn.lay_out("table", create_key_value_df(spark, expected, "old"), ["key"], 8)
    (target_bucket,) = store.snapshot().buckets_of(
        "table", create_key_value_df(spark, [7, 7, None], "")
    )
    for value, expected_parts in zip("abc", (2, 3, 1)):
        with store.transaction() as txn:
            txn.upsert("table", create_key_value_df(spark, [7], value), ["key"])
        assert sorted(map(tuple, store.read("table").collect())) == sorted(
            (expected | {7: value}).items()
        )
        histories = store.snapshot().tables["table"].buckets
        assert list(map(len, histories)) == [
            expected_parts if bucket == target_bucket else 1 for bucket in range(8)
        ]
        assert get_bucket_folders(store.snapshot().read("table", [target_bucket])) == {
            f"{BUCKET_COLUMN}={target_bucket}"
        }

    assert len(store.snapshot().tables["table"].parts) == 2
    store.compact()
    assert (
        len(store.snapshot().tables["table"].parts) == 1
        and len(get_bucket_folders(store.read("table"))) == 8
    )
    assert sorted(map(tuple, store.read("table").collect())) == sorted(
        (expected | {7: "c"}).items()
    )
    assert store.snapshot().read("table", []).isEmpty()
