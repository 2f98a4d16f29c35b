"""Capacity planning for an online scorer with a fixed number of profile and session state slots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from authrisk.functions.rules import BLOCK
from authrisk.operators.conform import (
    deduplicate_log,
    filter_with_session_and_user,
    filter_with_user_id,
)
from authrisk.operators.skew import salted_join, with_sorted_offsets
from authrisk.runtime import values_to_dataframe, union_all, materialize_to_parquet

_LOSS_METRICS = (
    "users_refused",
    "sessions_refused",
    "logins_unprofiled",
    "events_failed_closed",
    "needless_blocks",
)


def state_capacity_sizing(
    logins: DataFrame, scored_events: DataFrame, slot_counts: Sequence[int]
) -> DataFrame:
    """Count the refused IDs and affected requests for each candidate number of `slots`.

    Slots are allocated in order of first arrival and never freed, so an ID is refused if and only if at least `slots`
    IDs precede it. IDs are therefore ranked once for all sizes. A refused user's logins are scored without a profile.
    An action with a refused ID fails closed, and counts towards `needless_blocks` unless its score blocks it anyway.
    """
    session_users = materialize_to_parquet(
        filter_with_session_and_user(scored_events)
        .groupBy("session_id", "user_id")
        .agg(
            F.min("seq").alias("seq"),
            count("*").alias("events_failed_closed"),
            count_if(col("decision") != BLOCK).alias("needless_blocks"),
        )
    )
    arrivals = union_all(
        [
            deduplicate_log(filter_with_user_id(logins), "user_id"),
            session_users.select("seq", "user_id", "session_id"),
        ]
    )
    users = _rank_by_first_arrival(arrivals, "user_id").withColumn(
        "users_refused", lit(1)
    )
    sessions = _rank_by_first_arrival(session_users, "session_id").withColumn(
        "sessions_refused", lit(1)
    )
    for ids, key in ((users, "user_id"), (sessions, "session_id")):
        session_users = salted_join(
            session_users,
            ids.selectExpr(key, f"offset AS before_{key}"),
            [key],
            by=xxhash64("seq"),
        )
    event_losses = session_users.withColumn(
        "offset", greatest("before_user_id", "before_session_id")
    ).drop("seq")

    exceeded_slot_counts = F.filter(
        lit(list(slot_counts)), lambda slots: slots <= col("offset")
    )
    losses = union_all([users, sessions, event_losses]).withColumn(
        "slots", explode(exceeded_slot_counts)
    )
    return (
        union_all(
            [losses, values_to_dataframe(logins.sparkSession, "slots", slot_counts)]
        )
        .groupBy("slots")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _LOSS_METRICS),
            F.min("seq").alias("first_refusal_seq"),
        )
    )


def _rank_by_first_arrival(arrivals: DataFrame, key: str) -> DataFrame:
    """Return each ID with its first `seq`, its login count and its zero-based arrival rank as `offset`."""
    is_action = isnotnull("session_id").alias("is_action")
    first_arrivals = arrivals.groupBy(key).agg(
        F.min(struct("seq", is_action)).alias("first"),
        count_if(isnull("session_id")).alias("logins_unprofiled"),
    )
    ids = first_arrivals.select(key, "first.*", "logins_unprofiled")
    return materialize_to_parquet(
        with_sorted_offsets(ids, lit(1), ["seq", "is_action"])
    )
