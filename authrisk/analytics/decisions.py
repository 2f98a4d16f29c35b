"""Reports on the decisions that the engine made."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    greatest,
    lit,
    percentile_approx,
    when,
)

from authrisk.functions import rules
from authrisk.functions.clock import HOUR, period_start, utc_day
from authrisk.operators.logins import score_logins
from authrisk.operators.sessions import score_session_events
from authrisk.runtime import count_if_large, partition_by
from authrisk.schemas import ARRIVAL_ORDER, DECISION_COLUMNS, EVENT_TIME_ORDER
from authrisk.settings import Settings, Thresholds

# Support-facing names of the login risk factors, in the order of `rules.LOGIN_WEIGHTS`.
REASON_CODES = ("time", "attempts", "device", "location")

DECISION_BY_COUNT_COLUMN = {
    "allowed": rules.ALLOW,
    "challenged": rules.MFA_REQUIRED,
    "blocked": rules.BLOCK,
}
SOURCES = ("login", "session")


def select_decision_columns(scored: DataFrame) -> DataFrame:
    """Project scored logins or session actions onto a common schema, with a `source` column to distinguish them."""
    source, session_id_expr = (
        ("session", "session_id")
        if "session_id" in scored.columns
        else ("login", "bigint(NULL)")
    )
    common_columns = (
        "seq",
        "user_id",
        f"{session_id_expr} AS session_id",
        "timestamp_unix",
        *DECISION_COLUMNS,
    )
    return scored.selectExpr(f"'{source}' AS source", *common_columns)


def build_decision_log(scored_logins: DataFrame, scored_events: DataFrame) -> DataFrame:
    """Union login and session decisions into a single decision log."""
    return select_decision_columns(scored_logins).union(
        select_decision_columns(scored_events)
    )


def daily_decision_report(decisions: DataFrame) -> DataFrame:
    """Aggregate a decision log by UTC event day, source, decision and risk level."""
    day = utc_day(col("timestamp_unix")).alias("event_day")
    return decisions.groupBy(day, "source", "decision", "risk_level").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )


def hourly_decision_counts(
    scored_events: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count decisions per event-time hour and add any `previous_counts` for those same hours."""
    hourly_counts = scored_events.groupBy(
        period_start(col("timestamp_unix"), HOUR).alias("hour_start")
    ).agg(
        *(
            count_if(col("decision") == decision).alias(name)
            for name, decision in DECISION_BY_COUNT_COLUMN.items()
        ),
        expr("count_if(session_id IS NULL OR user_id IS NULL) AS failed_closed"),
        F.sum("score").alias("score_total"),
    )
    if previous_counts is not None:
        matching_counts = previous_counts.select(hourly_counts.columns).join(
            hourly_counts, "hour_start", "left_semi"
        )
        sums = (
            F.sum(name).alias(name) for name in hourly_counts.drop("hour_start").columns
        )
        hourly_counts = (
            hourly_counts.unionByName(matching_counts).groupBy("hour_start").agg(*sums)
        )
    return hourly_counts.withColumn(
        "mean_score", expr("score_total / (allowed + challenged + blocked)")
    )


def compute_score_quantiles(
    decisions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Compute approximate daily score percentiles per source, with a relative rank error of at most 1/`accuracy`."""
    quantiles = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy
    )
    return decisions.groupBy(
        "source", utc_day(col("timestamp_unix")).alias("event_day")
    ).agg(
        count("*").alias("row_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def explain_login_decisions(
    scored_logins: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return reason codes for each challenged or blocked login, and whether the model changed the decision."""
    factors = rules.weighted_factors()
    max_factor = greatest(*factors)
    top_reason = element_at(
        lit(list(REASON_CODES)), array_position(array(*factors), max_factor).cast("int")
    )
    rules_only_decision = rules.decide(
        rules.blend_scores(col("rule_score"), rules.float32(0)), thresholds
    )
    return scored_logins.where(col("decision") != rules.ALLOW).select(
        "seq",
        "user_id",
        "decision",
        "score",
        concat_ws(
            ",",
            *(when(factor > 0, name) for name, factor in zip(REASON_CODES, factors)),
        ).alias("reasons"),
        when(max_factor > 0, top_reason).otherwise("model").alias("main_reason"),
        (col("decision") != rules_only_decision).alias("model_tipped"),
    )


def replay_by_event_time(
    logins: DataFrame, events: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each row's rule-based score and decision under both arrival order and event-time order."""
    row_count = count_if_large(logins, events)

    def score_in_order(prefix: str, order: Sequence[str]) -> DataFrame:
        scored_logins = score_logins(logins, settings, order=order)
        log = build_decision_log(
            scored_logins, score_session_events(events, settings, order=order)
        )
        outcomes = log.selectExpr(
            "source",
            "seq",
            f"score AS {prefix}_score",
            f"decision AS {prefix}_decision",
        )
        return partition_by(outcomes, "source", "seq", row_count=row_count)

    return score_in_order("arrival", ARRIVAL_ORDER).join(
        score_in_order("replay", EVENT_TIME_ORDER), ["source", "seq"]
    )
