"""Token bucket tests: sliced evaluation must be bit-identical to a single sequential pass."""

import random
import sys
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from authrisk import Bucket
from authrisk.functions.tokens import MIN_LEVEL_RESOLUTION, Trial, consume_tokens
from authrisk.operators import rate_limits
from tests.brute_force.basics import Record, simulate_token_buckets
from tests.compare import assert_rows_equal
from tests.made_up import MONDAY
from tests.running import LARGE_INPUT_OVERRIDES, configured, table


def apply_rate_limit(spark, requests, bucket, levels_df=None):
    return rate_limits.rate_limit(
        table(spark, "logins", requests).select(*requests[0]),
        "user_id",
        bucket,
        levels_df,
    )


def generate_burst_requests(intervals, size=1500):
    """Generate requests from a single user at a rate that keeps the bucket from refilling to capacity."""
    rng = random.Random(3)
    timestamps = accumulate(rng.choices(intervals, k=size), initial=MONDAY)
    return [
        Record(seq=seq, user_id=1, timestamp_unix=ts - rng.choice([0] * 9 + [40]))
        for seq, ts in enumerate(timestamps)
    ]


def test_out_of_order_request_reduces_tokens(spark):
    requests = [
        Record(seq=seq, user_id=1, timestamp_unix=ts)
        for seq, ts in enumerate([100, 100, 100, 101, 102, 98, 102, 200])
    ]
    results = sorted(apply_rate_limit(spark, requests, Bucket(2, 0.5)).collect())
    assert [row.allowed for row in results] == [
        True,
        True,
        False,
        False,
        True,
        False,
        False,
        True,
    ]
    assert [row.tokens_after for row in results] == [1, 0, 0, 0.5, 0, -2, 0, 1]


@pytest.mark.parametrize("rate, most_passes", [(0.125, 3), (0.1, 7)])
def test_burst_converges_in_few_parallel_passes(
    spark, set_limits, monkeypatch, rate, most_passes
):
    set_limits(**LARGE_INPUT_OVERRIDES)
    slice_counts = []
    try_levels = rate_limits._try_levels
    monkeypatch.setattr(
        rate_limits,
        "_try_levels",
        lambda *args: slice_counts.append(len(args[2])) or try_levels(*args),
    )
    requests = generate_burst_requests([0, 1, 1, 2])
    assert_rows_equal(
        apply_rate_limit(spark, requests, Bucket(3, rate)),
        simulate_token_buckets(requests, "user_id", 3, rate),
    )
    assert slice_counts[0] > 20, "the flood should be cut into many slices"
    assert len(slice_counts) <= most_passes


@pytest.mark.parametrize("rate, most_passes", [(0.125, 4), (0.1, 7)])
def test_long_slices_converge_to_exact_result_with_prediction(
    spark, set_limits, monkeypatch, rate, most_passes
):
    set_limits(**LARGE_INPUT_OVERRIDES | {"hotKeyRows": 2000})
    passes, try_levels = [], rate_limits._try_levels
    monkeypatch.setattr(
        rate_limits,
        "_try_levels",
        lambda *args: passes.append(try_levels(*args)) or passes[-1],
    )
    requests = generate_burst_requests([0, 1, 1, 2], size=20_000)
    assert_rows_equal(
        apply_rate_limit(spark, requests, Bucket(3, rate)),
        simulate_token_buckets(requests, "user_id", 3, rate),
    )
    assert sum(not trial.is_exact for trial in passes[0].values()) > 5
    assert len(passes) <= most_passes


@pytest.mark.parametrize("bucket", [Bucket(3, 0.1), Bucket(3, 1.1), Bucket(2**25, 0.3)])
def test_burst_evaluation_avoids_per_request_python_loop(bucket):
    def count_trace_events(size):
        requests = generate_burst_requests([0, 1, 1, 2], size)
        trace_events = []
        intervals = np.diff(
            [MONDAY, *(request.timestamp_unix for request in requests)]
        ).astype(np.float32)

        def trace(*_):
            return trace_events.append(None) or trace

        previous_trace = sys.gettrace()
        sys.settrace(trace)
        try:
            trial = Trial.run(
                intervals,
                np.full_like(intervals, np.nan),
                bucket,
                bucket.capacity,
                MIN_LEVEL_RESOLUTION,
            )
        finally:
            sys.settrace(previous_trace)
        initial_state = [Record(key=1, tokens=bucket.capacity, last_refill=MONDAY)]
        *_, last = simulate_token_buckets(
            requests, "user_id", bucket.capacity, bucket.refill_rate, initial_state
        )
        assert trial.ends[0] == last.tokens_after
        return len(trace_events)

    assert count_trace_events(100_000) - count_trace_events(10_000) < 90_000 / 10


@given(
    st.lists(
        st.tuples(
            st.integers(0, 12), st.sampled_from([0, 1, *range(MONDAY, MONDAY + 180, 3)])
        ),
        min_size=30,
    ),
    st.sampled_from(
        [
            Bucket(3, 0.1),
            Bucket(3, 0.125),
            Bucket(0.5, 3),
            Bucket(2**25, 0.3),
            Bucket(7, 0),
        ]
    ),
    st.floats(-1e6, 1e6, width=32),
)
def test_vectorized_evaluation_across_keys_matches_sequential(
    arrivals, bucket, stored_tokens
):
    requests = [
        Record(key=key, timestamp_unix=ts)
        for key, ts in sorted(arrivals, key=lambda arrival: arrival[0])
    ]
    intervals, initial_levels = [], []
    for previous, request in pairwise([Record(key=None), *requests]):
        is_first = previous.key != request.key
        intervals.append(
            request.timestamp_unix - (0 if is_first else previous.timestamp_unix)
        )
        initial_levels.append(
            np.nan if not is_first else stored_tokens if request.key == 1 else np.inf
        )
    allowed, levels = consume_tokens(
        np.float32(intervals), np.float32(initial_levels), bucket, 0
    )
    initial_state = [Record(key=1, tokens=stored_tokens, last_refill=0)]
    expected = simulate_token_buckets(
        requests, "key", bucket.capacity, bucket.refill_rate, initial_state
    )
    assert list(zip(allowed, levels)) == [
        (row.allowed, row.tokens_after) for row in expected
    ]


@pytest.mark.parametrize("bucket", [Bucket(2.7, 0.1), Bucket(1000, 0), Bucket(0.5, 3)])
def test_slicing_is_exact_when_level_depends_on_full_history(spark, set_limits, bucket):
    set_limits(**LARGE_INPUT_OVERRIDES | {"hotKeyRows": 500})
    requests = generate_burst_requests([0, 1, 1, 2])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        assert_rows_equal(
            apply_rate_limit(spark, requests, bucket),
            simulate_token_buckets(
                requests, "user_id", bucket.capacity, bucket.refill_rate
            ),
        )


def test_saved_levels_preserve_rounding_and_negative_balance_across_runs(spark):
    timestamps = [
        MONDAY,
        MONDAY,
        0,
        MONDAY + 1,
        MONDAY + 2,
        MONDAY - 900,
        MONDAY + 3,
        MONDAY + 30,
    ]
    requests = [
        Record(seq=seq, user_id=1, timestamp_unix=ts)
        for seq, ts in enumerate(timestamps)
    ]
    levels_df = rate_limits.get_bucket_levels(
        apply_rate_limit(spark, requests[:3], Bucket()), "user_id"
    )
    assert_rows_equal(
        apply_rate_limit(spark, requests[3:], Bucket(), levels_df),
        simulate_token_buckets(requests, "user_id")[3:],
    )
