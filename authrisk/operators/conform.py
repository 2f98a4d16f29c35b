"""Conform raw logs to their schemas and validate rows before scoring."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from authrisk.functions.profile_records import RECORD_BYTES
from authrisk.functions.rules import event_type_name
from authrisk.runtime import as_column
from authrisk.schemas import LOGINS, SESSION_EVENTS

ACCEPTED = "accepted"


def conform_to_schema(
    log: DataFrame,
    schema: StructType,
    columns: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Cast a log to one of the schemas in `authrisk.schemas`. Values that cannot be cast become null.

    `columns` maps target fields to source columns or expressions. Unmapped fields are matched by name.
    """
    sources = {
        name: as_column((columns or {}).get(name, name)) for name in schema.names
    }
    return log.select(
        *(
            sources[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


@dataclass(frozen=True)
class LogValidator:
    """Row-level validation rules for a log. The predicates are simple comparisons, so they push down to the Parquet scan.

    Attributes:
        required: The columns that must not be null.
        legal: SQL predicates that non-null values must satisfy, keyed by column name.
        fault: The status of a row that has all required columns but contains an invalid value.
        enrich: Adds derived columns to all rows.
    """

    required: Sequence[str]
    legal: Mapping[str, str]
    fault: str = "out_of_range"
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows, including redelivered duplicates."""
        return self.enrich(raw_df.where(self._passes()))

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the distinct invalid rows, with the rejection reason in `status`."""
        return self.enrich(raw_df.where(f"NOT ({self._passes()})").distinct()).select(
            "*", self.status()
        )

    def status(self) -> Column:
        """Return the `status` column for raw rows: accepted, missing_field or the value of `fault`."""
        rejection_reason = f"if({self._is_complete()}, '{self.fault}', 'missing_field')"
        return expr(f"if({self._passes()}, '{ACCEPTED}', {rejection_reason}) AS status")

    def _is_complete(self) -> str:
        return " AND ".join(f"{name} IS NOT NULL" for name in self.required)

    def _passes(self) -> str:
        predicates = (
            rule if name in self.required else f"({name} IS NULL OR {rule})"
            for name, rule in self.legal.items()
        )
        return " AND ".join([self._is_complete(), *predicates])


def _unsigned_range_checks(**bit_widths: int) -> dict[str, str]:
    return {
        name: f"{name} BETWEEN 0 AND {2**width - 1}"
        for name, width in bit_widths.items()
    }


# A null user is valid: the login is scored without a profile.
LOGIN_VALIDATOR = LogValidator(
    required=(
        "timestamp_unix",
        "device_hash",
        "ip_hash",
        "geo_hash",
        "failed_attempts",
    ),
    legal=_unsigned_range_checks(
        timestamp_unix=32, ip_hash=32, geo_hash=32, failed_attempts=8
    ),
)

# Null ids and unknown codes pass validation: null ids fail closed, and unknown codes are scored as OTHER.
EVENT_VALIDATOR = LogValidator(
    required=("event_code", "timestamp_unix"),
    legal=_unsigned_range_checks(
        timestamp_unix=32, bytes_transferred=32, endpoint_hash=32
    ),
    enrich=lambda events: events.withColumn(
        "event_type", event_type_name(col("event_code"))
    ),
)

# Trailing bytes after the profile record are allowed and ignored.
RESTORE_VALIDATOR = LogValidator(
    required=("profile_bytes",),
    legal={"profile_bytes": f"length(profile_bytes) >= {RECORD_BYTES}"},
    fault="too_short",
)

LOG_VALIDATORS = {
    "logins": LOGIN_VALIDATOR,
    "session_events": EVENT_VALIDATOR,
    "profile_restores": RESTORE_VALIDATOR,
}


def conform_logins(
    log: DataFrame, columns: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Conform a table or stream to `LOGINS` and return the valid rows. See `conform_to_schema` for `columns`."""
    return LOGIN_VALIDATOR.accepted(conform_to_schema(log, LOGINS, columns))


def session_events(
    log: DataFrame, columns: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Conform a table or stream to `SESSION_EVENTS` and return the valid rows. See `conform_to_schema` for `columns`."""
    return EVENT_VALIDATOR.accepted(conform_to_schema(log, SESSION_EVENTS, columns))


def deduplicate_log(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `seq` and `columns` and drop redelivered duplicates. Projecting first reduces the shuffle size."""
    return log.select("seq", *columns).distinct()


def filter_with_user_id(log: DataFrame) -> DataFrame:
    """Return the rows with a resolved (non-null) `user_id`."""
    return log.where("user_id IS NOT NULL")


def filter_with_session_and_user(events: DataFrame) -> DataFrame:
    """Return the events with both a `session_id` and a `user_id`. Only these read or update state."""
    return events.where("session_id IS NOT NULL AND user_id IS NOT NULL")
