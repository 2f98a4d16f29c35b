"""Compare every query with an exact result against its brute-force implementation and reference SQL."""

from pathlib import Path

import duckdb
import pytest

from authrisk import queries
from authrisk.queries.index import discover_queries, load_reference_sql
from authrisk.schemas import TABLES
from tests.brute_force import BruteForce
from tests.compare import assert_rows_equal
from tests.running import (
    LARGE_INPUT_OVERRIDES,
    configured,
    override_limits,
    get_executed_plan,
    run_selected,
)

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if hasattr(BruteForce, name)]

SQL_QUERIES = {
    path.stem: path.stem
    for path in Path(queries.__file__).parent.glob("sql/*.sql")
    if path.stem in QUERIES
}
SQL_QUERIES |= {
    "stream_session_events": "resume_session_scoring",
    "stream_user_risk": "decay_risk",
    "stream_decision_counts": "hourly_decision_counts",
    "stream_session_expiry": "activity_spells",
    "stream_takeover_alerts": "takeover_alerts",
    "stream_merge_logs": "merged_calls",
}


def results(request, spark, input_dir):
    def run_query(name):
        df = QUERIES[name](spark, input_dir)
        assert "CartesianProduct" not in get_executed_plan(
            df
        ) and "NestedLoopJoin" not in get_executed_plan(df)
        return df.toArrow()

    return run_selected(request, run_query)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return results(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_skewed(request, spark, awkward_dir):
    with override_limits(spark, **LARGE_INPUT_OVERRIDES):
        return results(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_dir):
    return results(request, spark, empty_dir)


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, awkward_dir):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.ansi.enabled": False,
    }
    with override_limits(
        spark, broadcastRows=0, broadcastModelBytes=0, **LARGE_INPUT_OVERRIDES
    ), configured(spark, spark_conf):
        return results(request, spark, awkward_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_sample_matches_brute_force(name, on_sample, sample_dir, brute_force):
    assert_rows_equal(
        on_sample[name].result(), getattr(brute_force(sample_dir), name)()
    )


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_sample_matches_reference_sql(name, on_sample, sample_dir):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(load_reference_sql(SQL_QUERIES[name]))
        assert on_sample[name].result().column_names == expected.columns
        assert_rows_equal(
            on_sample[name].result(),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_edge_cases_and_split_hot_keys_match_brute_force(
    name, on_skewed, awkward_dir, brute_force
):
    expected = list(getattr(brute_force(awkward_dir), name)())
    assert expected, "the made-up traffic should give every query something to find"
    assert_rows_equal(on_skewed[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, on_nothing, empty_dir, brute_force):
    assert_rows_equal(
        on_nothing[name].result(), getattr(brute_force(empty_dir), name, list)()
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_logins",
        "model_as_of",
        "forest_leaf_coverage",
        "decay_risk",
        "risk_levels_by_tick",
        "verify_signatures",
        "clock_decay_by_config",
        "stream_merge_logs",
    ],
)
def test_lookup_tables_too_large_to_broadcast(
    name, without_broadcasts, awkward_dir, brute_force
):
    assert_rows_equal(
        without_broadcasts[name].result(), getattr(brute_force(awkward_dir), name)()
    )


def test_only_estimates_and_trained_models_lack_brute_force_reference():
    assert QUERIES.keys() - EXACT_QUERIES == {
        "approx_distinct_activity",
        "approx_score_quantiles",
        "fit_score_weights",
        "retrain_and_rescore",
        "stream_retrain_and_promote",
        "stream_wall_clock_decay",
        "train_isolation_forest",
    }
