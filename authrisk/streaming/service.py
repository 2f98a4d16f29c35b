"""Run the full engine as a long-running service that applies model loads, profile restores and decay ticks.

All logs share a global order. With `hold_back`, the service waits for the slowest log, so delays do not affect results.
Without it, a row that arrives after one it must precede, such as a restore after later logins, is quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from authrisk.functions.clock import period_start
from authrisk.operators.logins import LoginModel
from authrisk.plans import engine
from authrisk.plans.increments import Increment
from authrisk.plans.scoring import resolve_login_model
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming.models import LiveModels
from authrisk.streaming.runner import Stream, build_log_stream

LOGS = (*engine.LOGS, "model_loads")


def take_calls(new: Increment) -> None:
    """Apply the new rows from all five logs in `seq` order."""
    engine.apply_increment(new, _resolve_model(new))


def run_engine(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Append all scored traffic to `decisions` and maintain `user_profiles`, applying logged loads, restores and ticks.

    Each takes effect exactly at its `seq`, so batch boundaries and restarts do not affect the result. The service
    starts from the stored profiles and sessions, with no model unless the settings pin one.
    """
    return [build_log_stream(take_calls, LOGS, inputs, store, settings)]


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a rate stream that emits one `timestamp` per second."""
    return spark.readStream.format("rate").option("numPartitions", 1).load()


def serve(
    inputs: Inputs, store: Store, settings: Settings, clock: DataFrame | None = None
) -> list[Stream]:
    """Like `run_engine`, but with clock-driven ticks that decay all risk and save `user_profiles`, even when idle.

    Ticks occur at multiples of the tick interval. Ticks missed during downtime are applied on restart, and the store's
    `ticks_applied` mark holds the total count. The service starts with the model activated by the stored load
    requests. Pass `clock` to override the default `wall_clock`.
    """

    def step(new: Increment) -> None:
        txn = new.run
        prev_tick_time = new.run.before.marks.get("clock")
        num_ticks = (
            0
            if prev_tick_time is None
            else (txn.marks["clock"] - prev_tick_time) // settings.tick_seconds
        )
        txn.marks["ticks_applied"] = txn.marks.get("ticks_applied", 0) + num_ticks
        if num_ticks or any(map(new.has_rows, LOGS)) or txn.before.version == 0:
            engine.apply_increment(new, _resolve_model(new, stored_loads), num_ticks)

    stored_loads = inputs.read_optional("model_loads")
    # The clock's `seq` advances only on tick boundaries, so the seconds in between trigger no work.
    last_tick_time = period_start(
        unix_seconds("timestamp"), settings.tick_seconds
    ).alias("seq")
    clock = (wall_clock(inputs.spark) if clock is None else clock).select(
        last_tick_time
    )
    return [
        build_log_stream(
            step,
            [name for name in LOGS if name != "decay_ticks"],
            inputs,
            store,
            settings,
            clock=clock,
        )
    ]


def _resolve_model(
    new: Increment, initial_loads: DataFrame | None = None
) -> LoginModel | None:
    return (
        LiveModels(new, initial_loads)
        if new.settings.model_id is None
        else resolve_login_model(new.inputs, new.settings)
    )
