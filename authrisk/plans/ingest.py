"""Jobs that deduplicate raw logs and write each row to either the clean table or its quarantine table."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from authrisk.functions.clock import utc_day
from authrisk.operators.conform import LOG_VALIDATORS
from authrisk.runtime import union_all
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store


def ingest_logins(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Append new valid logins to `logins` with their `event_day`, and invalid ones to `logins_quarantine`."""
    _ingest("logins", inputs, store)


def ingest_session_events(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Append new actions to `session_events` with their type and day, and invalid ones to `session_events_quarantine`."""
    _ingest("session_events", inputs, store)


def _ingest(log_name: str, inputs: Inputs, store: Store) -> None:
    raw_df = inputs.read(log_name)
    quarantine_table = f"{log_name}_quarantine"
    valid_df, rejected_df = LOG_VALIDATORS[log_name].accepted(
        raw_df
    ).distinct(), LOG_VALIDATORS[log_name].rejected(raw_df)
    with store.transaction() as txn:
        if log_name in txn.before.tables:
            # Files may be ingested in any order, so deduplicate against each stored `seq` within the input's range.
            min_seq, max_seq = raw_df.agg(F.min("seq"), F.max("seq")).first()
            ingested_seqs = union_all(
                txn.before.read(table).select("seq")
                for table in (log_name, quarantine_table)
            )
            ingested_seqs = ingested_seqs.where(
                col("seq").between(lit(min_seq), lit(max_seq))
            )
            valid_df, rejected_df = (
                df.join(ingested_seqs, "seq", "left_anti")
                for df in (valid_df, rejected_df)
            )
        txn.append(
            log_name, valid_df.withColumn("event_day", utc_day(col("timestamp_unix")))
        )
        txn.append(quarantine_table, rejected_df)
