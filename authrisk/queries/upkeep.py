"""Maintenance queries for a running engine."""

from pyspark.sql import DataFrame, SparkSession

from authrisk.analytics import deliveries
from authrisk.plans import upkeep
from authrisk.queries.trial import run_job, run_stream
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.streaming import merging
from authrisk.streaming.service import LOGS


def rescore_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log deliveries and return corrections for decisions that are missing or wrong due to late rows."""
    service_snapshot = run_stream(
        merging.merge_logs, spark, data_dir, ["log_deliveries"], batches=1
    )
    return run_job(
        upkeep.rescore_out_of_order,
        Inputs(spark, data_dir, service=service_snapshot.root),
    ).read("corrections")


def lag_limit_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls per log that the service would quarantine under each candidate lag limit."""
    inputs = Inputs(spark, data_dir)
    return deliveries.simulate_lag_limits(
        inputs.read("log_deliveries"), {log: inputs.read_optional(log) for log in LOGS}
    )


def retire_idle_state(
    spark: SparkSession, data_dir: str, moment: int = 1743379200
) -> DataFrame:
    """Report when each profile and session was last active and whether it exceeds the idle timeout at `moment`."""
    return run_job(
        upkeep.retire_idle_state, Inputs(spark, data_dir), Settings(retire_at=moment)
    ).read("state_census")
