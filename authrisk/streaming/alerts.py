"""Real-time account takeover alerts from the login and session streams."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame

from authrisk.analytics.takeovers import find_new_device_logins, takeover_alerts
from authrisk.operators.conform import EVENT_VALIDATOR
from authrisk.plans.increments import Increment
from authrisk.plans.scoring import update_profiles_from_logins
from authrisk.settings import Settings
from authrisk.sources.folder import AppendOnlyFolder
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming.runner import Stream, build_log_stream

_NEW_LOGINS_SCHEMA = "login_seq long, user_id long, login_time long"


def raise_takeover_alerts(
    inputs: Inputs, store: Store, settings: Settings
) -> list[Stream]:
    """Append to `takeover_alerts` whenever a sensitive action closely follows a login from a new device.

    The first query writes new-device logins to its own store and publishes each batch once it is committed. The
    second joins them with session events using Spark's state store, regardless of which side arrives first or how
    late.
    """
    new_device_store = Store(store.spark, f"{store.root}/novelty")
    handoff_folder = AppendOnlyFolder(store.spark, f"{store.root}/handover")

    def append_new_device_logins(increment: Increment) -> None:
        logins_df = increment.admit("logins")
        profiles = update_profiles_from_logins(increment, logins_df, seeded=False)
        increment.run.append(
            "new_device_logins", find_new_device_logins(logins_df, profiles)
        )

    new_device_stream = build_log_stream(
        append_new_device_logins, ["logins"], inputs, new_device_store, settings
    )

    def apply_and_publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_device_stream.apply_batch(batch_df, batch_id)
        for part in new_device_store.snapshot().tables["new_device_logins"].parts[-1:]:
            if not handoff_folder.exists(f"committed/{part}"):
                temp_name = f"drafts/{uuid.uuid4().hex}"
                logins_df = store.spark.read.schema(_NEW_LOGINS_SCHEMA).parquet(
                    f"{new_device_store.root}/new_device_logins/{part}"
                )
                logins_df.write.parquet(f"{handoff_folder.path}/{temp_name}")
                handoff_folder.publish(temp_name, f"committed/{part}")

    def append_alerts(alerts_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id > txn.marks.get("batch_id", -1):
                txn.marks["batch_id"] = batch_id
                txn.append("takeover_alerts", alerts_df)
            else:
                # The alerts are already committed, but Spark only checkpoints the join state if the batch is evaluated.
                alerts_df.count()

    reader = store.spark.readStream.schema(_NEW_LOGINS_SCHEMA).option(
        "recursiveFileLookup", True
    )
    events_df = EVENT_VALIDATOR.accepted(inputs.stream("session_events"))
    alerts_df = takeover_alerts(
        reader.parquet(handoff_folder.make("committed")), events_df
    )
    alert_stream = Stream(
        "alerts", alerts_df, append_alerts, store, settings.state_partitions
    )
    return [
        replace(new_device_stream, apply_batch=apply_and_publish_batch),
        alert_stream,
    ]
