"""Test that approximate and model-fitting queries stay within their stated tolerance of the exact result."""

from bisect import bisect_left, bisect_right

import pytest
from authrisk.queries import models, reports
from tests.brute_force.basics import group_by
from tests.compare import assert_rows_equal


def test_score_quantiles_are_within_rank_tolerance(spark, sample_dir, brute_force):
    groups = group_by(
        brute_force(sample_dir).decisions(), lambda row: (row.source, row.event_day)
    )
    actual = reports.approx_score_quantiles(spark, sample_dir).collect()
    assert sorted((row.source, row.event_day) for row in actual) == sorted(groups)
    for row in actual:
        scores = sorted(
            float(decision.score) for decision in groups[row.source, row.event_day]
        )
        rank_tolerance = 0.002 * len(scores) + 1
        assert row.row_count == len(scores)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in scores
            min_rank = bisect_left(scores, estimate) + 1
            max_rank = bisect_right(scores, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(scores)
                <= max_rank + rank_tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, awkward_dir, brute_force):
    logins = brute_force(awkward_dir).logins
    actual = reports.approx_distinct_activity(spark, awkward_dir).collect()
    assert sorted(row.event_day for row in actual) == sorted(
        {login.event_day for login in logins}
    )
    for row in actual:
        assert row.login_count == sum(
            login.event_day == row.event_day for login in logins
        )
        for window, days in [("day", 1), ("week", 7)]:
            window_logins = [
                login
                for login in logins
                if 0 <= (row.event_day - login.event_day).days < days
            ]
            for name, column in [
                ("users", "user_id"),
                ("devices", "device_hash"),
                ("ips", "ip_hash"),
            ]:
                exact_count = len({login[column] for login in window_logins} - {None})
                assert row[f"{name}_{window}"] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


def test_fitted_probabilities_match_reference_optimum(spark, awkward_dir, brute_force):
    expected = brute_force(awkward_dir).best_attack_probabilities(
        train_before=1742774400
    )
    assert_rows_equal(
        models.fit_score_weights(spark, awkward_dir), expected, tolerance=1e-3
    )
