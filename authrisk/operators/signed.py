"""Verify and parse login reports signed by external gateways. Outputs never contain key material."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from authrisk.functions import payloads, signatures
from authrisk.operators.conform import ACCEPTED, deduplicate_log
from authrisk.runtime import collect_if_small, union_all

VALID = "valid"

_NUM_SALTS = 256


def verify_signatures(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `status`: unknown_key, incomplete, valid or mismatch. Supports streaming and keeps duplicate deliveries."""
    key = col("key_bytes")
    padded_keys = keys.where(key.isNotNull()).select(
        "key_id",
        signatures.padded_key(key, signatures.INNER_PAD).alias("_inner"),
        signatures.padded_key(key, signatures.OUTER_PAD).alias("_outer"),
    )
    expected_signature = signatures.hmac_sha256(
        col("_inner"), col("_outer"), col("payload")
    )
    status = (
        when(isnull("_inner"), "unknown_key")
        .when(expr("payload IS NULL OR signature IS NULL"), "incomplete")
        .when(col("signature") == expected_signature, VALID)
        .otherwise("mismatch")
    )
    if collect_if_small(padded_keys.select()) is not None:
        joined = records.join(broadcast(padded_keys), "key_id", "left")
    else:
        # Salt every key: one gateway may sign most of the log, and a stream cannot be counted to find hot keys.
        salted_keys = padded_keys.withColumn(
            "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        )
        joined = records.withColumn("_salt", pmod(F.hash("seq"), _NUM_SALTS)).join(
            salted_keys, ["key_id", "_salt"], "left"
        )
    return joined.select(*records.columns, status.alias("status"))


def fingerprint() -> Column:
    """Return the deduplication key shared by a verified record and its replays, or null if the record is invalid.

    A valid signature is already a digest of the payload, so payloads need not be hashed again or shuffled.
    """
    return when(
        col("status") == VALID, concat("signature", col("key_id").cast("binary"))
    )


def parse_reports(verified: DataFrame) -> DataFrame:
    """Return one narrow row per `seq` with its `fingerprint`, a `well_formed` flag and the parsed login fields.

    Only payloads with a valid signature reach the JSON parser.
    """
    trusted_payload = when(col("status") == VALID, col("payload"))
    parsed = verified.select(
        "seq",
        fingerprint().alias("fingerprint"),
        payloads.parse_report(trusted_payload, F.hex("signature")).alias("report"),
    )
    report = col("report")
    typed = parsed.withColumns(payloads.login_fields(report))
    return (
        typed.withColumn("well_formed", payloads.is_well_formed(report))
        .drop("report")
        .distinct()
    )


def get_first_deliveries(reports: DataFrame) -> DataFrame:
    """Return the minimum `seq` per `fingerprint`. In a streaming query, these are kept in Spark's state store."""
    return (
        reports.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("seq").alias("seq"))
    )


def classify_reports(reports: DataFrame, first_deliveries: DataFrame) -> DataFrame:
    """Assign a `status` to each row from `parse_reports`: unverified, replayed, malformed or accepted.

    `first_deliveries` is the output of `get_first_deliveries`. The join key is `seq`, so a heavily replayed record
    does not create a hot key. Login columns are set to null unless the row is accepted.
    """
    status = (
        when(isnull("fingerprint"), "unverified")
        .when(isnull("is_original"), "replayed")
        .when(col("well_formed"), ACCEPTED)
        .otherwise("malformed")
    )
    flagged = reports.join(
        first_deliveries.selectExpr("seq", "true AS is_original"), "seq", "left"
    )
    field_exprs = (
        f"if(status = '{ACCEPTED}', {name}, NULL) AS {name}"
        for name in payloads.FIELD_BITS
    )
    return flagged.withColumn("status", status).selectExpr(
        "seq", "status", *field_exprs
    )


def audit_keys(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Report usability and verification statistics for every key that is stored or referenced by a record."""
    is_valid = col("status") == VALID
    verified = verify_signatures(records.where("key_id IS NOT NULL"), keys)
    outcomes = deduplicate_log(
        verified,
        "key_id",
        "status",
        when(is_valid, col("signature")).alias("valid_signature"),
    )
    return (
        union_all(
            [outcomes, keys.selectExpr("key_id", "key_bytes IS NOT NULL AS is_usable")]
        )
        .groupBy("key_id")
        .agg(
            expr("count_if(is_usable) > 0 AS key_usable"),
            count("seq").alias("record_count"),
            count_if(is_valid).alias("valid_count"),
            expr("count_if(status = 'mismatch') AS mismatch_count"),
            (count_if(is_valid) - count_distinct("valid_signature")).alias(
                "replay_count"
            ),
            F.max(when(is_valid, col("seq"))).alias("last_valid_seq"),
        )
    )
