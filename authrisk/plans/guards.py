"""Ingestion jobs for signature verification, replay detection and rate limiting."""

from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from authrisk import schemas
from authrisk.operators import rate_limits, signed
from authrisk.operators.conform import ACCEPTED
from authrisk.operators.logins import score_logins
from authrisk.operators.skew import bloom_prefilter
from authrisk.plans.increments import Increment, process_new_files
from authrisk.plans.scoring import (
    LOGIN_DECISION_COLUMNS,
    resolve_login_model,
    update_profiles_from_logins,
)
from authrisk.runtime import (
    truncate_lineage,
    is_small,
    partition_by,
    materialize_for_reuse,
    union_all,
    materialize_to_parquet,
)
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store, Transaction

THROTTLED = "THROTTLED"


def verify_signatures(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Split the signed log into `valid_records` and `invalid_records`, adding a `status` to each row."""
    records = inputs.read("signed_records")
    verified = signed.verify_signatures(records, inputs.read("signing_keys"))
    with store.transaction() as txn:
        # Hash records only once: find the invalid ones, then get the valid ones with an anti join.
        invalid = txn.replace(
            "invalid_records", verified.where(col("status") != signed.VALID).distinct()
        ).result()
        valid = records.dropDuplicates(["seq"]).join(invalid, "seq", "left_anti")
        txn.replace("valid_records", valid.withColumn("status", lit(signed.VALID)))


def publish_reports(
    txn: Transaction, records: DataFrame, classified: DataFrame
) -> Future[DataFrame]:
    """Append accepted reports to `logins`, and rejected records to `signed_records_quarantine` with their status."""
    is_accepted = col("status") == ACCEPTED
    classified = truncate_lineage(classified)
    logins_future = txn.append(
        "logins", classified.where(is_accepted).select(*schemas.LOGINS.names)
    )
    rejected = classified.where(~is_accepted).select("seq", "status")
    candidates = bloom_prefilter(records, rejected, "seq").dropDuplicates(["seq"])
    txn.append("signed_records_quarantine", candidates.join(rejected, "seq"))
    return logins_future


def _ingest_reports(new: Increment) -> Future[DataFrame]:
    """Ingest new reports, saving each fingerprint's first `seq` in `report_ledger` so later runs can detect replays."""
    records = new.logs["signed_records"]
    partitioned = partition_by(records, "seq") if is_small(records) else records
    reports = materialize_to_parquet(
        signed.parse_reports(
            signed.verify_signatures(partitioned, new.inputs.read("signing_keys"))
        )
    )
    ledger = new.state("report_ledger", reports, seeded=False)
    first_deliveries = materialize_for_reuse(
        signed.get_first_deliveries(
            reports if ledger.rows is None else union_all([reports, ledger.rows])
        )
    )
    ledger.save(first_deliveries)
    return publish_reports(
        new.run, records, signed.classify_reports(reports, first_deliveries)
    )


def ingest_signed_logins(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Ingest new signed reports into `logins`, quarantining unverified, replayed and malformed ones."""
    process_new_files(_ingest_reports, ["signed_records"], inputs, store, settings)


def apply_rate_limit(
    new: Increment, requests: DataFrame, key: str, seeded: bool = False
) -> DataFrame:
    """Rate-limit `requests`, append them to `marked_requests`, update `token_buckets` and return the marked rows."""
    buckets = new.state("token_buckets", requests.select(col(key).alias("key")), seeded)
    rate_limited = rate_limits.rate_limit(
        requests, key, new.settings.bucket, buckets.rows
    )
    marked_requests = new.run.append("marked_requests", rate_limited).result()
    levels = rate_limits.get_bucket_levels(marked_requests, key)
    buckets.save(
        levels
        if buckets.rows is None
        else levels.unionByName(buckets.rows.join(levels, "key", "left_anti"))
    )
    return marked_requests


def rate_limit(
    inputs: Inputs, store: Store, settings: Settings, seeded: bool = False
) -> None:
    """Mark new session events as allowed or throttled in `marked_requests`.

    Uses one token bucket per user, or per `settings.limit_by` key if configured.
    """
    key = settings.limit_by or "user_id"

    def process_increment(new: Increment) -> None:
        requests = new.admit("session_events").select(
            "seq", col(key).cast("long"), "timestamp_unix"
        )
        apply_rate_limit(new, requests, key, seeded)

    process_new_files(process_increment, ["session_events"], inputs, store, settings)


def resume_rate_limit(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Run `rate_limit`, seeding the first run with the `token_buckets` stored before the start of the log."""
    rate_limit(inputs, store, settings, seeded=True)


def guarded_login_scoring(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Verify new signed reports, rate-limit by IP address, score the allowed logins and append to `guarded_decisions`.

    Rejected reports do not consume tokens, and throttled reports do not update profiles.
    """

    def process_increment(new: Increment) -> None:
        logins_future = _ingest_reports(new)
        model = resolve_login_model(inputs, settings)
        marked_logins = apply_rate_limit(new, logins_future.result(), "ip_hash").drop(
            "tokens_after"
        )
        allowed_logins = marked_logins.where("allowed").drop("allowed")
        scored_logins = score_logins(
            allowed_logins,
            settings,
            model,
            update_profiles_from_logins(new, allowed_logins, seeded=False),
        )
        decisions = union_all(
            [
                scored_logins,
                marked_logins.where("NOT allowed").withColumn(
                    "decision", lit(THROTTLED)
                ),
            ]
        )
        new.run.append("guarded_decisions", decisions.select(*LOGIN_DECISION_COLUMNS))

    process_new_files(process_increment, ["signed_records"], inputs, store, settings)
