"""Example-based tests for the scoring rules, covering all boundary values."""

import pytest
from pyspark.sql.functions import array, length, lit

from authrisk import Bucket, Settings, Thresholds, schemas
from authrisk.analytics.login_threats import unusual_login_hours
from authrisk.forest.scoring import Forests
from authrisk.functions import bloom, clock, rules
from authrisk.functions.features import unsigned_mod
from authrisk.functions.moments import MomentSums
from authrisk.operators.conform import conform_logins, session_events, conform_to_schema
from authrisk.operators.logins import add_login_history, score_logins
from authrisk.operators.profiles import (
    build_profiles,
    export_profiles,
    running_login_stats,
)
from authrisk.operators.sessions import score_session_events
from tests.brute_force.basics import blank_profile, encode_bloom_filter
from tests.compare import collect_column
from tests.made_up import MONDAY, leaf, make_model_file, split
from tests.running import table


def evaluate_on_literals(spark, function, values, data_type="long"):
    return list(
        spark.range(1)
        .select(*(function(lit(value).cast(data_type)) for value in values))
        .first()
    )


def login(seq, device=1001, geo=77, hour=10, failed=0, user=1):
    return seq, user, MONDAY + hour * 3600, device, 0, geo, failed


def test_time_of_day_risk_bands(spark):
    risks = evaluate_on_literals(
        spark, rules.time_of_day_risk, [0, 5, 6, 8, 9, 18, 19, 22, 23]
    )
    assert risks == pytest.approx([1, 1, 0.5, 0.5, 0, 0, 0.3, 0.3, 1])


def test_failed_attempt_risk_bands(spark):
    risks = evaluate_on_literals(
        spark, rules.failed_attempt_risk, [0, 1, 2, 3, 4, 5, 255]
    )
    assert risks == pytest.approx([0, 0.3, 0.3, 0.7, 0.7, 1, 1])


def test_boundary_and_null_scores_get_stricter_outcome(spark):
    levels = evaluate_on_literals(
        spark, rules.risk_level, [0.29999, 0.3, 0.6, 0.8, None], "float"
    )
    assert levels == ["LOW", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL"]
    decisions = evaluate_on_literals(
        spark,
        lambda score: rules.decide(score, Thresholds(0.7, 0.9)),
        [0.69, 0.7, 0.9, None],
        "float",
    )
    assert decisions == ["ALLOW", "MFA_REQUIRED", "BLOCK", "BLOCK"]
    assert evaluate_on_literals(spark, rules.clamp, [-1, 2, None], "float") == [0, 1, 1]


def test_hashes_are_read_as_unsigned(spark):
    hashes = [1, 1001, 1001 + 2**22, -(2**63), -1, 2**63 - 1]
    assert evaluate_on_literals(
        spark, lambda value: array(*bloom.bit_positions(value)), hashes
    ) == [
        [1, 0, 433],
        [1001, 0, 1305],
        [1001, 0, 1305],
        [0, 0, 0],
        [2047, 2047, 1615],
        [2047, 2047, 1615],
    ]
    assert evaluate_on_literals(
        spark, lambda value: unsigned_mod(value, 1000), hashes
    ) == [1, 1, 305, 808, 615, 807]


def test_local_hours_follow_daylight_saving(spark):
    dst_start = 1741503600
    timestamps = [0, dst_start - 1, dst_start, 2**32 - 1]
    assert evaluate_on_literals(
        spark, lambda seconds: clock.local_hour(seconds, "America/New_York"), timestamps
    ) == [19, 1, 3, 1]
    assert evaluate_on_literals(spark, clock.local_hour, timestamps) == [0, 6, 7, 6]


def test_login_scores_and_profile_for_single_user(spark):
    failures_and_hour_tree = [
        split(1, 2, 1, 0.25),
        split(3, 4, 0, 0.25),
        leaf(2),
        leaf(5),
        leaf(10),
    ]
    login_count_tree = [split(1, 2, 5, 0.02), leaf(3), leaf(12)]
    model = Forests(
        table(
            spark,
            "model_files",
            [("two", make_model_file(failures_and_hour_tree, login_count_tree))],
        )
    ).fixed("two")
    rows = [
        login(1),
        login(2, hour=18),
        login(3, hour=22, failed=1),
        login(4, 2002, 88, 3, 5),
        login(5, 2002, 77, 7, 3),
    ]
    logins_df = table(spark, "logins", rows)

    assert collect_column(score_logins(logins_df), "score") == pytest.approx(
        [0.21, 0, 0.099, 0.54, 0.201], abs=1e-6
    )
    scored = sorted(score_logins(logins_df, model=model).collect())
    assert [row.rule_score for row in scored] == pytest.approx(
        [0.35, 0, 0.165, 0.9, 0.335], abs=1e-6
    )
    assert [row.ml_score for row in scored] == pytest.approx(
        [0.644177, 0.475093, 0.475093, 0.62275, 0.62275], abs=1e-6
    )
    assert [row.decision for row in scored] == [
        "MFA_REQUIRED",
        "ALLOW",
        "ALLOW",
        "BLOCK",
        "MFA_REQUIRED",
    ]

    (profile,) = build_profiles(logins_df).collect()
    assert (
        profile.login_count,
        profile.login_hour_mean,
        profile.login_hour_variance,
    ) == (5, 12, 246)
    assert profile.current_risk_score == 0
    assert collect_column(
        running_login_stats(logins_df), "login_hour_mean"
    ) == pytest.approx([10, 14, 50 / 3, 13.25, 12])


def test_devices_and_locations_share_one_bloom_filter_per_user(spark):
    rows = [
        login(1, 5, 5),
        login(2, 9000, 77),
        login(3, 77, 9000),
        login(4, 77, 5, user=2),
    ]
    rows += [login(5, user=None), login(6, user=None)]
    history = sorted(add_login_history(table(spark, "logins", rows)).collect())
    assert [row.known_device for row in history] == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert [row.known_location for row in history] == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert [row.login_count for row in history] == [1, 2, 3, 1, None, None]


def test_bloom_lookup_combines_stored_and_new_bits(spark):
    # Hash 1001 maps to bits 1001, 0 and 1305; any small hash sets bit 0.
    profiles_df = table(
        spark,
        "user_profiles",
        [
            blank_profile(1)(
                login_count=40, bloom_filter=encode_bloom_filter({1001, 1305})
            )
        ],
    )
    assert collect_column(
        add_login_history(table(spark, "logins", [login(1)]), profiles_df),
        "known_device",
    ) == [False]
    history = sorted(
        add_login_history(
            table(spark, "logins", [login(1, device=7), login(2)]), profiles_df
        ).collect()
    )
    assert [(row.known_device, row.login_count) for row in history] == [
        (False, 41),
        (True, 42),
    ]


def test_session_velocity(spark):
    cases = [
        # session ID, timestamp, event code, expected score
        (10, 100, 1, 0),
        (10, 101, 6, 0.78),
        (10, 102, 0, 0.1),
        (10, 102, 3, 0.3),
        (10, 90, 4, 0.4),
        (None, 91, 1, 1),
        (10, 92, 5, 0.515),
        (10, 93, 6, 0.63),
        (11, 0, 1, 0),
        (11, 1, 6, 0.6),
        (11, 2, 99, 0.1),
    ]
    rows = [
        (seq, session_id, 1, code, ts)
        for seq, (session_id, ts, code, _) in enumerate(cases)
    ]
    scored_df = score_session_events(
        session_events(table(spark, "session_events", rows))
    )
    assert collect_column(scored_df, "score") == pytest.approx(
        [score for *_, score in cases], abs=1e-6
    )


def test_exactly_three_standard_deviations_is_not_unusual(spark):
    # With nine logins at one hour and one an hour later, the later hour has a z-score of exactly 3.
    hours = {1: [10] * 9 + [11, 11], 2: [10] * 9 + [11, 12], 3: [10] * 10 + [3]}
    rows = [
        login(100 * user + index, hour=hour, user=user)
        for user in hours
        for index, hour in enumerate(hours[user])
    ]
    assert collect_column(unusual_login_hours(table(spark, "logins", rows)), "seq") == [
        210
    ]


def test_moments_stay_exact_over_a_trillion_values(spark):
    count = 10**12
    constant_sums = MomentSums(*map(lit, (count, 23 * count, 529 * count)))
    outlier_sums = MomentSums(*map(lit, (count, 23 * count - 1, 529 * count - 45)))
    actual = (
        spark.range(1)
        .select(constant_sums.moments().deviations, outlier_sums.moments().deviations)
        .first()
    )
    assert actual[0] == 0
    assert actual[1] == pytest.approx(1, rel=1e-9)


def test_export_without_request_returns_all_profiles(spark):
    profiles_df = table(spark, "user_profiles", [blank_profile(1), blank_profile(2)])
    assert collect_column(export_profiles(profiles_df), "is_stored", by="user_id") == [
        True,
        True,
    ]


def test_conforms_external_log_to_login_schema(spark):
    external_df = spark.sql(
        "SELECT 1 AS seq, '42' AS account, 5 AS timestamp_unix, 'phone' AS device, 'many' AS failed_attempts"
    )
    column_mapping = {
        "user_id": "account",
        "device_hash": length("device"),
        "ip_hash": lit(0),
        "geo_hash": lit(0),
    }
    conformed_df = conform_to_schema(external_df, schemas.LOGINS, column_mapping)
    assert conformed_df.schema.simpleString() == schemas.LOGINS.simpleString()
    assert tuple(conformed_df.first()) == (1, 42, 5, 5, 0, 0, None)
    assert conform_logins(external_df, column_mapping).isEmpty()
    assert (
        conform_logins(
            external_df, column_mapping | {"failed_attempts": lit(0)}
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Thresholds(0.6, 0.5),
        lambda: Thresholds(-0.1, 0.5),
        lambda: Thresholds(30, 50),
        lambda: Thresholds(float("nan"), 0.5),
        lambda: Bucket(-1, 1),
        lambda: Bucket(1, float("inf")),
        lambda: Settings(decay_rate=1.5),
        lambda: Settings(tick_seconds=0),
        lambda: Settings(timezone="Atlantis/Harbour"),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()
