"""Backtest alternative thresholds, decay settings and rate limits against recorded traffic."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    when,
)

from authrisk.analytics.decisions import DECISION_BY_COUNT_COLUMN, SOURCES
from authrisk.forest.scoring import Forests
from authrisk.functions import rules
from authrisk.functions.search import struct_array_literal
from authrisk.operators.configs import validate_configs
from authrisk.operators.logins import score_logins
from authrisk.operators.rate_limits import build_request_timeline, spend_tokens
from authrisk.operators.sessions import score_session_events
from authrisk.operators.timeline import running_max, row_count
from authrisk.runtime import collect_if_small, values_to_dataframe, union_all
from authrisk.settings import Bucket, Settings

# Decayed scores below this are reported as 0.
NEGLIGIBLE_RISK = 1e-30


def _cross_join_configs(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Cross join `df` with `configs`, inlining a small config set as a literal and using a sharded join otherwise."""
    config_rows = collect_if_small(configs)
    if config_rows is not None:
        return df.select("*", inline(struct_array_literal(config_rows, configs.schema)))
    num_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_configs = configs.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS _shard"
    )
    return (
        df.selectExpr("*", f"pmod(hash(*), {num_shards}) AS _shard")
        .join(replicated_configs, "_shard")
        .drop("_shard")
    )


def policy_replay(
    logins: DataFrame,
    events: DataFrame,
    configs: DataFrame,
    forests: Forests,
    settings: Settings = Settings(),
) -> DataFrame:
    """Count the logins and actions that each configuration with valid thresholds would allow, challenge and block.

    Histories are computed once, and logins are scored once per model regardless of how many configurations share it.
    """
    valid_configs = validate_configs(configs).where("threshold_fault IS NULL")
    valid_configs = valid_configs.select(
        "config_id",
        when(col("model_id").isin(forests.ids), col("model_id")).alias("loaded_id"),
        "score_threshold_mfa",
        "score_threshold_block",
    )
    model_ids = [
        model_id
        for (model_id,) in valid_configs.select("loaded_id").distinct().collect()
    ]
    # Scores are 32-bit floats with limited cardinality, so pre-aggregate them before the cross join with the configs.
    login_scores = (
        score_logins(logins, settings, forests.each(model_ids))
        .groupBy("model_id", "score")
        .count()
    )
    event_scores = score_session_events(events).groupBy("score").count()
    scores = union_all(
        [
            login_scores.selectExpr("'login' AS source", "model_id", "score", "count"),
            event_scores.selectExpr("'session' AS source", "score", "count"),
            values_to_dataframe(logins.sparkSession, "source", SOURCES).selectExpr(
                "source", "0L AS count"
            ),
        ]
    )
    decision = rules.decide_with_row_thresholds(
        col("score"), col("score_threshold_mfa"), col("score_threshold_block")
    )
    counts = {
        name: when(decision == value, col("count")).otherwise(0)
        for name, value in DECISION_BY_COUNT_COLUMN.items()
    }
    return (
        _cross_join_configs(scores, valid_configs)
        .where("source = 'session' OR count = 0 OR model_id <=> loaded_id")
        .groupBy("config_id", "source", isnotnull("loaded_id").alias("model_loaded"))
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )


def clock_decay_by_config(
    latest_risks: DataFrame, configs: DataFrame, as_of_time: int
) -> DataFrame:
    """Decay each user's latest risk score to `as_of_time` under every valid decay configuration.

    Decay ticks are aligned to multiples of the tick interval.
    """
    valid_configs = (
        validate_configs(configs)
        .where("decay_fault IS NULL")
        .select("config_id", "decay_rate", "tick_interval_sec")
    )
    ticks = expr(
        f"greatest({int(as_of_time)}L DIV tick_interval_sec - last_event_time DIV tick_interval_sec, 0)"
    )
    score = col("current_risk_score") * F.pow(
        rules.float32(1) - col("decay_rate"), ticks
    )
    return _cross_join_configs(latest_risks, valid_configs).select(
        "config_id",
        "user_id",
        ticks.alias("ticks"),
        when(score >= NEGLIGIBLE_RISK, score).otherwise(0.0).alias("decayed_score"),
    )


def threshold_index(score: Column, steps: int) -> Column:
    """Return the largest k for which `score` is at or above the 32-bit float nearest to k/`steps`."""
    floor_index = floor(score.cast("double") * steps)
    return (
        when(((floor_index + 1) / steps).cast("float") <= score, floor_index + 1)
        .otherwise(floor_index)
        .cast("int")
    )


def threshold_sweep(decisions: DataFrame) -> DataFrame:
    """Count the rows and users in a decision log that each threshold from 0 to 100 percent would stop.

    Each row and user is counted once, at the highest threshold that stops it. A cumulative sum then gives the totals
    for the lower thresholds.
    """
    threshold_percent = threshold_index(col("score"), 100).alias("threshold_percent")
    user_max_threshold = F.max("threshold_percent").over(
        Window.partitionBy("source", "user_id")
    )
    threshold_counts = (
        decisions.groupBy("source", "user_id", threshold_percent)
        .count()
        .withColumn(
            "peaking_user",
            when(col("threshold_percent") == user_max_threshold, col("user_id")),
        )
    )
    sources = values_to_dataframe(decisions.sparkSession, "source", SOURCES)
    threshold_grid = sources.selectExpr(
        "source", "explode(sequence(0, 100)) AS threshold_percent", "0L AS count"
    )
    cumulative_window = Window.partitionBy("source").orderBy(desc("threshold_percent"))
    return (
        union_all([threshold_counts, threshold_grid])
        .groupBy("source", "threshold_percent")
        .agg(
            F.sum(F.sum("count")).over(cumulative_window).alias("rows_stopped"),
            F.sum(F.count("peaking_user"))
            .over(cumulative_window)
            .alias("users_stopped"),
        )
    )


def simulate_rate_limits(
    requests: DataFrame,
    key: str,
    capacities: Sequence[int],
    refill_seconds: Sequence[int],
) -> DataFrame:
    """Simulate token bucket throttling for each capacity and refill interval, sorting the log once for all pairs."""
    bucket_params = list(product(capacities, refill_seconds))
    buckets = [Bucket(capacity, 1 / seconds) for capacity, seconds in bucket_params]
    numbered_requests = build_request_timeline(
        requests.select("seq", key, "timestamp_unix"), key
    ).through(nth=row_count())
    last_allowed = {
        f"last_{index}": running_max(expr(f"if(allowed_{index}, nth, 0)"))
        for index in range(len(bucket_params))
    }
    request_outcomes = spend_tokens(numbered_requests, buckets).through(**last_allowed)

    bucket_stats_sql = ", ".join(
        f"""named_struct('capacity', {capacity}, 'refill_seconds', {seconds}, 'requests', count(*),
                         'throttled', count_if(NOT allowed_{index}), 'denial_run', max(nth - last_{index}))"""
        for index, (capacity, seconds) in enumerate(bucket_params)
    )
    stats_by_key = request_outcomes.aggregate(
        expr(f"array({bucket_stats_sql}) AS sizes")
    )
    param_grid = requests.sparkSession.sql(
        f"VALUES {', '.join(map(str, bucket_params))} AS sizes(capacity, refill_seconds)"
    )
    return (
        union_all([stats_by_key.selectExpr("inline(sizes)"), param_grid])
        .fillna(0)
        .groupBy("capacity", "refill_seconds")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("throttled").alias("throttled"),
            count_if(col("throttled") > 0).alias("users_throttled"),
            F.max("denial_run").alias("longest_denial_run"),
        )
    )
