"""Input table schemas and column lists shared across modules.

`seq` is the global arrival sequence number across all logs. A redelivered row is an exact duplicate, including `seq`.
Unsigned 64-bit IDs and hashes keep their bit pattern in a bigint, so values of 2^63 and above read as negative.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOGINS = _table(
    seq=LongType(),
    user_id=LongType(),
    timestamp_unix=LongType(),
    device_hash=LongType(),
    ip_hash=LongType(),
    geo_hash=LongType(),
    failed_attempts=IntegerType(),
)

SESSION_EVENTS = _table(
    seq=LongType(),
    session_id=LongType(),
    user_id=LongType(),
    event_code=IntegerType(),
    timestamp_unix=LongType(),
    bytes_transferred=LongType(),
    endpoint_hash=LongType(),
)

# Both variance columns hold the sum of squared deviations (M2), not divided by the count.
USER_PROFILES = _table(
    user_id=LongType(),
    login_hour_mean=DoubleType(),
    login_hour_variance=DoubleType(),
    login_count=LongType(),
    bytes_per_session_mean=DoubleType(),
    bytes_per_session_variance=DoubleType(),
    current_risk_score=FloatType(),
    last_seen_unix=LongType(),
    bloom_filter=BinaryType(),
)

SESSION_STATES = _table(
    session_id=LongType(),
    event_count=IntegerType(),
    last_score=FloatType(),
    last_event_time=LongType(),
)

ENGINE_CONFIGS = _table(
    config_id=StringType(),
    model_id=StringType(),
    score_threshold_mfa=FloatType(),
    score_threshold_block=FloatType(),
    decay_rate=FloatType(),
    tick_interval_sec=LongType(),
)

TABLES = {
    "logins": LOGINS,
    "session_events": SESSION_EVENTS,
    "user_profiles": USER_PROFILES,
    "session_states": SESSION_STATES,
    "stored_actions": SESSION_EVENTS,
    "token_buckets": _table(key=LongType(), tokens=FloatType(), last_refill=LongType()),
    "engine_configs": ENGINE_CONFIGS,
    "signed_records": _table(
        seq=LongType(),
        key_id=StringType(),
        payload=BinaryType(),
        signature=BinaryType(),
    ),
    "signing_keys": _table(key_id=StringType(), key_bytes=BinaryType()),
    "profile_restores": _table(seq=LongType(), profile_bytes=BinaryType()),
    "decay_ticks": _table(seq=LongType(), ticked_at=TimestampType()),
    "model_files": _table(model_id=StringType(), file_bytes=BinaryType()),
    "model_loads": _table(
        seq=LongType(), model_id=StringType(), requested_at=TimestampType()
    ),
    "log_deliveries": _table(
        seq=LongType(), log_name=StringType(), batch_no=IntegerType()
    ),
    "login_labels": _table(
        label_id=LongType(),
        login_seq=LongType(),
        is_attack=BooleanType(),
        reviewed_at=TimestampType(),
    ),
}

# Tables that share the global `seq` counter.
LOGS = (
    "logins",
    "session_events",
    "signed_records",
    "profile_restores",
    "model_loads",
    "decay_ticks",
)

# Ordering constraints: each log's rows must be applied before later rows of the listed logs. A restore overwrites
# login history and risk, a tick decays previously set risk, and a model load applies to subsequent logins.
MUST_PRECEDE = {
    "logins": ("profile_restores",),
    "session_events": ("profile_restores", "decay_ticks"),
    "profile_restores": ("logins", "session_events", "decay_ticks"),
    "decay_ticks": ("session_events", "profile_restores"),
    "model_loads": ("logins",),
}

# Optional boolean column in streaming input files. When true, the row is a heartbeat rather than a log record, and only
# signals that the log shipper has sent everything up to its `seq`.
HEARTBEAT = "heartbeat"

# Lookup key of each state table.
STATE_KEYS = {
    "user_profiles": "user_id",
    "session_states": "session_id",
    "stored_actions": "session_id",
    "token_buckets": "key",
    "report_ledger": "fingerprint",
}

# Requests for a user's profile as of just before `request_seq`, or as of the end of the logs if it is null.
EXPORT_REQUESTS = _table(user_id=LongType(), request_seq=LongType())

# Columns that scoring adds to a login or session action.
DECISION_COLUMNS = (
    "decision",
    "risk_level",
    "score",
    "reason_code",
    "ml_score",
    "rule_score",
)

# Sentinel `seq` values that sort before all log rows (used for stored state) and after all log rows.
BEFORE_LOG = -(2**63)
AFTER_LOG = 2**63 - 1

# Sort keys for the two supported scoring orders.
ARRIVAL_ORDER = ("seq",)
EVENT_TIME_ORDER = ("timestamp_unix", "seq")
