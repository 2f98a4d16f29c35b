"""Verify and decode signed login reports as they arrive."""

from authrisk.operators import signed
from authrisk.plans.guards import publish_reports
from authrisk.plans.increments import Increment
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming.runner import Stream, build_incremental_stream


def ingest_signed_logins(
    inputs: Inputs, store: Store, settings: Settings
) -> list[Stream]:
    """Append accepted reports to `logins`, and forged, replayed and malformed ones to `signed_records_quarantine`.

    Spark's state store retains the first `seq` of every valid report indefinitely, since a replay can arrive at any
    time. Each batch therefore looks up only its own reports and never scans the history.
    """
    verified = signed.verify_signatures(
        inputs.stream("signed_records"), inputs.read("signing_keys")
    )
    first_deliveries = signed.get_first_deliveries(
        verified.withColumn("fingerprint", signed.fingerprint())
    )

    def step(increment: Increment) -> None:
        records = increment.logs["signed_records"]
        classified = signed.classify_reports(
            signed.parse_reports(records), increment.logs["originals"]
        )
        publish_reports(increment.run, records.drop("status"), classified)

    streams = {"signed_records": verified, "originals": first_deliveries.select("seq")}
    return [build_incremental_stream(step, streams, inputs, store, settings)]
