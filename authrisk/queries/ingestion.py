"""Ingestion queries for raw logs, signed reports and rate limiting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from authrisk import schemas
from authrisk.operators import signed
from authrisk.operators.conform import ACCEPTED
from authrisk.plans import guards, ingest
from authrisk.queries.trial import run_job
from authrisk.runtime import union_all
from authrisk.settings import Bucket, Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Snapshot


def _union_with_quarantine(
    tables: Snapshot, clean_table: str, quarantine_table: str
) -> DataFrame:
    return union_all(
        [
            tables.read(clean_table).withColumn("status", lit(ACCEPTED)),
            tables.read(quarantine_table),
        ]
    )


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated logins with their `status` and, for accepted rows, their `event_day`."""
    tables = run_job(ingest.ingest_logins, Inputs(spark, data_dir))
    return _union_with_quarantine(tables, "logins", "logins_quarantine").select(
        *schemas.LOGINS.names, "event_day", "status"
    )


def ingest_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated session actions with their type name, `status` and, for accepted rows, `event_day`."""
    tables = run_job(ingest.ingest_session_events, Inputs(spark, data_dir))
    columns = [
        "event_type" if name == "event_code" else name
        for name in schemas.SESSION_EVENTS.names
    ]
    events = _union_with_quarantine(
        tables, "session_events", "session_events_quarantine"
    )
    return events.select(*columns, "event_day", "status")


def verify_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed record's verification status: valid, mismatch, incomplete or unknown key."""
    tables = run_job(guards.verify_signatures, Inputs(spark, data_dir))
    return union_all(map(tables.read, ("valid_records", "invalid_records"))).select(
        "seq", "key_id", "status"
    )


def report_outcomes(tables: Snapshot) -> DataFrame:
    """Return each signed report in an ingestion job's output with its `status` and, if accepted, its login fields."""
    outcomes = _union_with_quarantine(tables, "logins", "signed_records_quarantine")
    return outcomes.select("seq", "status", *schemas.LOGINS.names[1:])


def ingest_signed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse signed reports into typed logins, flagging those that are unverified, replayed or malformed."""
    return report_outcomes(
        run_job(guards.ingest_signed_logins, Inputs(spark, data_dir))
    )


def guarded_login_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified report's decision: THROTTLED if its IP exceeds the rate limit, otherwise score-based."""
    decisions = run_job(guards.guarded_login_scoring, Inputs(spark, data_dir)).read(
        "guarded_decisions"
    )
    return decisions.select(
        "seq", "user_id", "ip_hash", "decision", "risk_level", "score"
    )


def signing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verified, failed and replayed records per key to reveal failed rotations, abuse and unused keys."""
    inputs = Inputs(spark, data_dir)
    return signed.audit_keys(inputs.read("signed_records"), inputs.read("signing_keys"))


def rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each session action as allowed or throttled using a per-user token bucket."""
    requests = run_job(guards.rate_limit, Inputs(spark, data_dir)).read(
        "marked_requests"
    )
    return requests.select("seq", "user_id", "allowed", "tokens_after")


def resume_rate_limit(
    spark: SparkSession, data_dir: str, bucket: Bucket = Bucket(3, 0.1)
) -> DataFrame:
    """Flag each session action as allowed or throttled, resuming from the user's stored token bucket."""
    requests = run_job(
        guards.resume_rate_limit, Inputs(spark, data_dir), Settings(bucket=bucket)
    ).read("marked_requests")
    return requests.select("seq", "user_id", "allowed", "tokens_after")
