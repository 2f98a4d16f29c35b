"""User risk distribution and rankings of the highest-risk users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lead,
    max_by,
    row_number,
    when,
)

from authrisk.functions.rules import BLOCK, RISK_LEVELS
from authrisk.operators.conform import filter_with_session_and_user, filter_with_user_id
from authrisk.operators.logins import LoginModel, score_logins
from authrisk.operators.milestones import AsOfLookup
from authrisk.operators.risk import decay_score
from authrisk.runtime import truncate_lineage


def risk_levels_by_tick(
    scored_events: DataFrame, ticks: DataFrame, decay_rate: float
) -> DataFrame:
    """Compute the user count per risk level and the mean risk after each tick.

    A score is valid from the tick after its action until the user's next action. Users with the same score and tick
    range are aggregated before the range is exploded, so the exploded row count does not scale with the user count.
    """
    ticks = ticks.select("seq")
    tick_lookup = AsOfLookup(ticks)
    user_window = Window.partitionBy("user_id").orderBy("first_tick")
    scores = filter_with_session_and_user(scored_events).select(
        "seq", "user_id", "score"
    )
    score_intervals = (
        tick_lookup.count_before(scores, "first_tick", col("seq"))
        .groupBy("user_id", "first_tick")
        .agg(max_by("score", "seq").alias("score"))
        .withColumn(
            "end_tick",
            lead("first_tick", default=tick_lookup.count()).over(user_window),
        )
        .where("first_tick < end_tick")
        .groupBy("first_tick", "end_tick", "score")
        .agg(count("*").alias("users"))
    )
    risk = decay_score(col("score"), decay_rate, expr("tick - first_tick + 1"))
    user_count = col("users")
    is_low = risk < RISK_LEVELS["MEDIUM"]
    is_high = risk >= RISK_LEVELS["HIGH"]
    level_conditions = {
        "low_users": is_low,
        "medium_users": ~is_low & ~is_high,
        "high_users": is_high,
    }
    per_tick = (
        score_intervals.withColumn(
            "tick", expr("explode(sequence(first_tick, end_tick - 1))")
        )
        .groupBy("tick")
        .agg(
            *(
                F.sum(when(condition, user_count)).alias(name)
                for name, condition in level_conditions.items()
            ),
            (F.sum(risk * user_count) / F.sum(user_count)).alias("mean_risk"),
        )
    )
    all_ticks = tick_lookup.count_before(
        ticks.distinct(), "tick", col("seq")
    ).withColumnRenamed("seq", "tick_seq")
    return (
        all_ticks.join(per_tick, "tick", "left")
        .fillna(0, list(level_conditions))
        .drop("tick")
    )


def aggregate_user_actions(scored_events: DataFrame) -> DataFrame:
    """Compute each user's `blocked_events` and latest risk score in a single pass.

    The score is null if all of the user's actions failed closed.
    """
    risk_update_seq = when(isnotnull("session_id"), col("seq"))
    return (
        filter_with_user_id(scored_events)
        .groupBy("user_id")
        .agg(
            F.max(risk_update_seq).alias("last_seq"),
            max_by("score", risk_update_seq).alias("current_risk_score"),
            count_if(col("decision") == BLOCK).alias("blocked_events"),
        )
    )


def get_top_risky_users(
    decayed_risks: DataFrame,
    action_totals: DataFrame,
    logins: DataFrame,
    model: LoginModel | None,
    top_n: int = 100,
) -> DataFrame:
    """Return the `top_n` users by decayed risk score, with their blocked login and action counts.

    `decayed_risks` comes from `decay_risk` and `action_totals` from `aggregate_user_actions`.
    Login decisions are independent across users, so only the top users' logins are scored.
    """
    sort_order = [desc("decayed_score"), asc("user_id")]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("risk_rank")
    top_users = truncate_lineage(
        decayed_risks.orderBy(*sort_order)
        .limit(top_n)
        .select("user_id", rank, "decayed_score")
    )
    scored_logins = score_logins(
        logins.join(broadcast(top_users), "user_id", "left_semi"), model=model
    )
    blocked = scored_logins.groupBy("user_id").agg(
        count_if(col("decision") == BLOCK).alias("blocked_logins")
    )
    return (
        top_users.join(blocked, "user_id", "left")
        .join(action_totals.select("user_id", "blocked_events"), "user_id", "left")
        .fillna(0, ["blocked_logins", "blocked_events"])
    )
