"""Current user risk, set by the latest session action and reduced on every decay tick."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bitwise_not,
    coalesce,
    col,
    expr,
    least,
    lit,
    max_by,
)

from authrisk.functions import rules
from authrisk.operators.conform import filter_with_session_and_user
from authrisk.operators.milestones import AsOfLookup
from authrisk.operators.timeline import Timeline, running_max, running_last
from authrisk.runtime import union_all
from authrisk.schemas import BEFORE_LOG
from authrisk.settings import validate_decay_rate

# Twice the number of halvings needed for the largest 32-bit float to underflow to zero.
_FLOAT_OCTAVES = 2 * 278


def latest_risk(scored_events: DataFrame) -> DataFrame:
    """Return each user's latest action by arrival order, across sessions. Its score overwrites all earlier ones."""
    latest = (
        filter_with_session_and_user(scored_events)
        .groupBy("user_id")
        .agg(
            F.max("seq").alias("last_seq"),
            max_by("session_id", "seq").alias("session_id"),
            max_by("timestamp_unix", "seq").alias("last_event_time"),
            max_by("score", "seq").alias("current_risk_score"),
        )
    )
    return latest.withColumn("risk_level", rules.risk_level(col("current_risk_score")))


def get_stored_risk(profiles: DataFrame) -> DataFrame:
    """Return the risk scores from stored profiles, with a `last_seq` that precedes the logs."""
    return profiles.select(
        "user_id", lit(BEFORE_LOG).alias("last_seq"), "current_risk_score"
    )


def merge_latest_risk(*risks: DataFrame) -> DataFrame:
    """Return each user's latest risk score across tables such as those from `latest_risk` and `get_stored_risk`."""
    latest_score = max_by("current_risk_score", "last_seq").alias("current_risk_score")
    return (
        union_all(risks)
        .groupBy("user_id")
        .agg(F.max("last_seq").alias("last_seq"), latest_score)
    )


def decay_score(score: Column, rate: float, tick_count: Column) -> Column:
    """Return `score` as a double after `tick_count` ticks of exponential decay at `rate` per tick."""
    return score * F.pow(lit(1.0 - validate_decay_rate(rate)), tick_count)


def decay_score_float32(score: Column, rate: float, tick_count: Column) -> Column:
    """Decay a stored score, rounding to float32 on each tick so the result does not depend on when it is saved."""
    factor = float(np.float32(1) - np.float32(validate_decay_rate(rate)))
    # After this many ticks, even the largest float has reached a fixed point.
    max_ticks = (
        0
        if factor == 1
        else 1 if factor == 0 else math.ceil(_FLOAT_OCTAVES / -math.log2(factor))
    )
    factors = array_repeat(
        rules.float32(factor), least(tick_count, lit(max_ticks)).cast("int")
    )
    return aggregate(factors, score, lambda acc, x: acc * x)


def count_ticks_since(
    users: DataFrame, ticks: DataFrame, since_seq: Column
) -> DataFrame:
    """Add `ticks`, the count of distinct ticks after `since_seq` (all ticks if null). Expects one row per user."""
    # Bitwise NOT reverses the sort order, so `count_before` counts the later ticks.
    reversed_ticks = AsOfLookup(ticks.select(bitwise_not("seq").alias("seq")))
    reversed_seq = bitwise_not(coalesce(since_seq, lit(BEFORE_LOG)))
    with_ticks = reversed_ticks.count_before(
        users, "ticks", reversed_seq, row_id="user_id"
    )
    return with_ticks.withColumn("ticks", col("ticks").cast("long"))


def decay_risk(risks: DataFrame, ticks: DataFrame, rate: float) -> DataFrame:
    """Decay each user's score from `merge_latest_risk` by the ticks that arrived since it was set.

    The result is always recomputed from the undecayed score, so no tick can be applied twice.
    """
    return count_ticks_since(risks, ticks, col("last_seq")).select(
        "user_id",
        col("current_risk_score").alias("start_score"),
        "ticks",
        decay_score(col("current_risk_score"), rate, col("ticks")).alias(
            "decayed_score"
        ),
    )


def risk_periods(
    scored_events: DataFrame, previous_periods: DataFrame | None = None
) -> DataFrame:
    """Group each user's consecutive actions at one risk level into SCD Type 2 periods from `from_seq` to `to_seq`.

    The latest period is open. Open periods in `previous_periods` are extended or closed, and included in the result.
    """
    entries = filter_with_session_and_user(scored_events).selectExpr(
        "user_id", "seq", "1L AS event_count", "score AS peak_score"
    )
    if previous_periods is not None:
        open_periods = previous_periods.where("to_seq IS NULL").drop(
            "to_seq", "risk_level"
        )
        entries = entries.unionByName(open_periods.withColumnRenamed("from_seq", "seq"))

    timeline = (
        Timeline.of(entries, "user_id")
        .with_columns(risk_level=rules.risk_level(col("peak_score")))
        .before(previous_level=running_last("risk_level"))
        .with_columns(starts_at=expr("if(previous_level = risk_level, NULL, seq)"))
        .before(previous_start=running_max("starts_at"))
    )
    # Each action counts towards its own period; an action that starts a period also closes the previous one.
    contributions = expr("""
        stack(2,
              coalesce(starts_at, previous_start), bigint(NULL), event_count, peak_score,
              if(starts_at IS NOT NULL, previous_start, NULL), starts_at, 0L, float(NULL))
        AS (from_seq, to_seq, event_count, peak_score)
    """)
    period_updates = timeline.transform(
        lambda df: df.select(*timeline.group, contributions)
    )
    return period_updates.where("from_seq IS NOT NULL").aggregate(
        F.max("to_seq").alias("to_seq"),
        rules.risk_level(F.max("peak_score")).alias("risk_level"),
        F.sum("event_count").alias("event_count"),
        F.max("peak_score").alias("peak_score"),
        by=["from_seq"],
    )
