"""Track the last activity of each profile and session, and identify those past their idle timeout.

Both kinds of state share one DataFrame, keyed by `store` (profile or session) and `state_id`. Timestamps come from the
senders' clocks and only the maximum is used, so late or duplicate rows never move the last activity backwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from authrisk.operators.conform import filter_with_session_and_user, filter_with_user_id
from authrisk.runtime import union_all

PROFILE, SESSION = "profile", "session"

# The key column of each state store.
ID_COLUMNS = {PROFILE: "user_id", SESSION: "session_id"}


def get_stored_activity(states: DataFrame, actions: DataFrame) -> DataFrame:
    """Return activity times from the sessions and recent actions stored before the logs began, for `get_last_activity`."""
    return _select_activity_times(SESSION, states, "last_event_time").unionByName(
        _select_action_times(actions)
    )


def get_last_activity(
    logins: DataFrame, events: DataFrame, prior_activity: DataFrame
) -> DataFrame:
    """Return each id's `last_active` time across `prior_activity`, accepted logins and accepted events with both ids."""
    activity = union_all(
        [
            prior_activity,
            _select_activity_times(
                PROFILE, filter_with_user_id(logins), "timestamp_unix"
            ),
            _select_action_times(events),
        ]
    )
    return activity.groupBy("store", "state_id").agg(
        F.max("last_active").alias("last_active")
    )


def build_state_inventory(
    profiles: DataFrame,
    states: DataFrame,
    actions: DataFrame,
    activity: DataFrame,
    idle_cutoffs: dict[str, int],
) -> DataFrame:
    """Return `last_active`, `retired` and `action_count` for each profile and each session with stored state or actions.

    Args:
        profiles: The profile store. A profile's `last_seen_unix` also counts as activity.
        states: The session store.
        actions: The sessions' recent actions, counted in `action_count`. The count is null for profiles.
        activity: The output of `get_last_activity`.
        idle_cutoffs: The cutoff time for each store. Ids last active strictly before it are retired.
    """
    stored_activity = [
        _select_activity_times(PROFILE, profiles, "last_seen_unix"),
        _select_activity_times(SESSION, states, "last_event_time").withColumn(
            "actions", lit(0)
        ),
        _select_activity_times(SESSION, actions, "timestamp_unix").withColumn(
            "actions", lit(1)
        ),
    ]
    cutoff = when(col("store") == PROFILE, idle_cutoffs[PROFILE]).otherwise(
        idle_cutoffs[SESSION]
    )
    return (
        union_all(
            [union_all(stored_activity).withColumn("is_held", lit(True)), activity]
        )
        .groupBy("store", "state_id")
        .agg(
            F.max("last_active").alias("last_active"),
            F.max("is_held").alias("is_held"),
            F.sum("actions").alias("n"),
        )
        .where("is_held")
        .withColumn("retired", col("last_active") < cutoff)
        .selectExpr(
            "store", "state_id", "last_active", "retired", "int(n) AS action_count"
        )
    )


def get_retired_ids(inventory: DataFrame, store: str) -> DataFrame:
    """Return the retired ids of `store`, aliased to its key column, with `last_active`."""
    retired = inventory.where(col("retired") & (col("store") == store))
    return retired.select(col("state_id").alias(ID_COLUMNS[store]), "last_active")


def _select_activity_times(store: str, df: DataFrame, time_column: str) -> DataFrame:
    return df.selectExpr(
        f"'{store}' AS store",
        f"{ID_COLUMNS[store]} AS state_id",
        f"{time_column} AS last_active",
    )


def _select_action_times(actions: DataFrame) -> DataFrame:
    unpivot_expr = (
        f"stack(2, '{PROFILE}', user_id, '{SESSION}', session_id) AS (store, state_id)"
    )
    return filter_with_session_and_user(actions).selectExpr(
        unpivot_expr, "timestamp_unix AS last_active"
    )
