"""Serialisation of the 320-byte profile records exchanged with online scorers.

Spark has no expression for the raw bits of a float, so whole Arrow batches are reinterpreted with NumPy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, rpad, struct
from pyspark.sql.types import BinaryType

from authrisk import schemas

# The record layout, little-endian.
RECORD_DTYPE = np.dtype(
    [
        ("user_id", "<i8"),
        ("login_hour_mean", "<f8"),
        ("login_hour_variance", "<f8"),
        ("login_count", "<i8"),
        ("bytes_per_session_mean", "<f8"),
        ("bytes_per_session_variance", "<f8"),
        ("current_risk_score", "<f4"),
        ("padding", "V4"),
        ("last_seen_unix", "<i8"),
        ("bloom_filter", "V256"),
    ]
)
RECORD_BYTES = RECORD_DTYPE.itemsize

_FIELDS = schemas.USER_PROFILES.names


@arrow_udf(BinaryType())
def _pack(profiles: pa.Array) -> pa.Array:
    records = np.zeros(len(profiles), RECORD_DTYPE)
    for name in _FIELDS:
        records[name] = profiles.field(name).to_numpy(zero_copy_only=False)
    return pa.array(records.view(f"V{RECORD_BYTES}").tolist(), pa.binary())


@arrow_udf(schemas.USER_PROFILES)
def _unpack(packed: pa.Array) -> pa.Array:
    records = np.frombuffer(b"".join(packed.to_pylist()), RECORD_DTYPE)
    columns = [
        records[name].tolist() if name == "bloom_filter" else records[name]
        for name in _FIELDS
    ]
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], _FIELDS)


def encode_profile() -> Column:
    """Encode a row's profile columns as a binary record. All profile columns must be non-null."""
    return _pack(struct(*_FIELDS))


def decode_profile(record: Column) -> Column:
    """Decode the profile at the start of `record` into a struct. Short buffers are zero-padded."""
    return _unpack(rpad(coalesce(record, lit(b"")), RECORD_BYTES, lit(b"\0")))
