"""Maintenance jobs for a running engine: rescoring after out-of-order rows and archiving idle state."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from authrisk.analytics.corrections import History, corrections
from authrisk.functions.profile_records import encode_profile
from authrisk.operators import idleness
from authrisk.operators.call_order import CALL_KEY, OUT_OF_ORDER
from authrisk.operators.conform import EVENT_VALIDATOR, LOGIN_VALIDATOR
from authrisk.operators.idleness import PROFILE, SESSION
from authrisk.operators.profiles import decode_restores
from authrisk.operators.skew import with_sorted_offsets
from authrisk.plans import engine
from authrisk.plans.increments import Increment, process_new_files, max_watermark
from authrisk.plans.scoring import update_stored_actions
from authrisk.runtime import union_all
from authrisk.schemas import BEFORE_LOG, LOGS, STATE_KEYS
from authrisk.settings import NO_MODEL, Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Snapshot, Store, Transaction


def get_out_of_order_rows(snapshot: Snapshot) -> DataFrame:
    """Return the `log_name` and `seq` of every row that a job or stream quarantined as out of order."""
    quarantine_dfs = (
        [snapshot.read("late_calls")] if "late_calls" in snapshot.tables else []
    )
    for log_name in LOGS:
        if (quarantined := snapshot.get(f"{log_name}_quarantine")) is not None:
            quarantine_dfs.append(quarantined.withColumn("log_name", lit(log_name)))
    if not quarantine_dfs:
        raise LookupError(f"{snapshot.root} has no quarantine")
    return union_all(
        df.where(col("status") == OUT_OF_ORDER).select(CALL_KEY)
        for df in quarantine_dfs
    )


def rescore_out_of_order(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Overwrite `corrections` with the decisions a service missed or got wrong because of out-of-order rows.

    The inputs are the full logs, the service's initial state and its store, which is not modified.
    """
    if inputs.service is None:
        raise ValueError(
            "rescoring needs the store of the service that quarantined the rows"
        )
    if settings.model_id is None:
        model_loads = inputs.read("model_loads")
    else:
        model_id = None if settings.model_id == NO_MODEL else settings.model_id
        model_loads = inputs.spark.sql(
            "SELECT ? AS seq, string(?) AS model_id", [BEFORE_LOG, model_id]
        )
    history = History(
        inputs.logins,
        inputs.events,
        decode_restores(inputs.read_optional("profile_restores")),
        model_loads,
        inputs.forests(named_in=model_loads),
        inputs.read_optional("user_profiles"),
        inputs.read_optional("session_states"),
    )
    late_rows = get_out_of_order_rows(Store(inputs.spark, inputs.service).snapshot())
    with store.transaction() as txn:
        txn.replace("corrections", corrections(history, late_rows, settings))


def retire_idle_state(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Update profiles, sessions and their recent actions, then archive those past their idle timeout.

    `archived_profiles` holds records that `restore_profiles` can apply, with `seq` continuing from the end of the logs.
    Sessions and their actions go to `archived_sessions` and `archived_actions`. `state_census` records each ID's status
    in the latest run. An archived ID that reappears starts from empty state unless it is restored.

    New rows are applied in one commit. A second commit atomically moves idle rows from the state tables to the
    archives, so no row is lost or duplicated.
    """
    process_new_files(
        _track_activity,
        engine.TRAFFIC_LOGS,
        inputs,
        store,
        settings,
        optional=engine.MAINTENANCE_LOGS,
    )
    retired_at = int(time.time()) if settings.retire_at is None else settings.retire_at
    idle_cutoffs = {
        PROFILE: retired_at - settings.profile_idle_seconds,
        SESSION: retired_at - settings.session_idle_seconds,
    }
    with store.transaction() as txn:
        tables = map(
            txn.before.read,
            ("user_profiles", "session_states", "stored_actions", "last_activity"),
        )
        inventory = txn.replace(
            "state_census", idleness.build_state_inventory(*tables, idle_cutoffs)
        ).result()
        retired_users, retired_sessions = (
            idleness.get_retired_ids(inventory, state_type).withColumn(
                "retired_at", lit(retired_at).cast("long")
            )
            for state_type in (PROFILE, SESSION)
        )
        txn.append(
            "archived_sessions",
            _evict_retired_state(txn, "session_states", retired_sessions),
        )
        txn.append(
            "archived_actions",
            _evict_retired_state(txn, "stored_actions", retired_sessions),
        )
        activity = txn.before.read("last_activity")
        txn.replace(
            "last_activity",
            activity.join(
                inventory.where("retired"), ["store", "state_id"], "left_anti"
            ),
        )

        last_seq = (
            max_watermark(*map(txn.marks.get, (*engine.LOGS, "archived_until"))) or 0
        )
        numbered = with_sorted_offsets(
            _evict_retired_state(txn, "user_profiles", retired_users),
            lit(1),
            ["user_id"],
        )
        restore_columns = (
            (col("offset") + last_seq + 1).alias("seq"),
            encode_profile().alias("profile_bytes"),
        )
        txn.append(
            "archived_profiles",
            numbered.select(*restore_columns, *retired_users.columns),
        )
        txn.marks["archived_until"] = last_seq + retired_users.count()


def _track_activity(new: Increment) -> None:
    """Apply new rows to all state and update `last_activity`, since state tables lack each ID's last active time."""
    logins = LOGIN_VALIDATOR.accepted(new.logs["logins"])
    events = EVENT_VALIDATOR.accepted(new.logs["session_events"])
    previous_activity = new.run.before.get("last_activity")
    if previous_activity is None:
        previous_activity = idleness.get_stored_activity(
            *map(new.inputs.read_optional, ("session_states", "stored_actions"))
        )
    new.run.replace(
        "last_activity", idleness.get_last_activity(logins, events, previous_activity)
    )
    update_stored_actions(new, events)
    engine.advance_profiles(new)


def _evict_retired_state(
    txn: Transaction, table: str, retired_ids: DataFrame
) -> DataFrame:
    """Remove `retired_ids` from a state table and return the removed rows."""
    state = txn.before.read(table)
    key = STATE_KEYS[table]
    txn.replace(table, state.join(retired_ids, key, "left_anti").select(state.columns))
    return state.join(retired_ids, key)
