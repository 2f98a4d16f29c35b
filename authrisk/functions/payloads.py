"""Strict parsing of the JSON login reports sent by gateways.

Spark's JSON parser is too lenient to validate reports: it reads "7" as 7 and -0 as 0, and it ignores trailing
content after the first value. Payloads are preprocessed so that each of these cases can be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    from_json,
    get,
    isnotnull,
    lit,
    lpad,
    regexp_replace,
    size,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from authrisk import schemas

# Bit width of each unsigned integer field in a report. Only `user_id` may be missing or null.
FIELD_BITS = {
    "user_id": 64,
    "timestamp_unix": 32,
    "device_hash": 64,
    "ip_hash": 32,
    "geo_hash": 32,
    "failed_attempts": 8,
}

# Fields are read as strings so that fractions, exponents and values outside the bigint range remain detectable.
_REPORT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*FIELD_BITS, "end_mark")]
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_QUOTE_BEFORE_DIGIT = r'"(?=\d|\\u003\d)'
_MINUS_ZERO = r"-0(?!\d)"


def parse_report(payload: Column, sentinel: Column) -> Column:
    """Parse `payload` into a struct of string fields, or null unless it is exactly one UTF-8 JSON object.

    The payload is parsed as the first element of an array whose second element holds `sentinel`. The sentinel must
    be a string that cannot occur in the payload, such as the payload's own digest.
    """
    text = try_validate_utf8(payload.cast("string"))
    text = regexp_replace(
        regexp_replace(text, _QUOTE_BEFORE_DIGIT, '"quoted '), _MINUS_ZERO, "-1"
    )
    json_array = concat(lit("["), text, lit(',{"end_mark":"'), sentinel, lit('"}]'))
    # Transforming a one-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return transform(
        array(from_json(json_array, ArrayType(_REPORT_SCHEMA), _STRICT_JSON_OPTIONS)),
        lambda parsed: when(
            (size(parsed) == 2) & (get(parsed, 1)["end_mark"] == sentinel),
            get(parsed, 0),
        ),
    )[0]


def _parse_unsigned(text: Column, bits: int) -> Column:
    """Parse a digits-only string into its unsigned bit pattern, or null if it is malformed or at least 2^bits."""
    max_text = str(2**bits - 1)
    is_valid = text.rlike(rf"\A\d{{1,{len(max_text)}}}\z") & (
        lpad(text, len(max_text), "0") <= max_text
    )
    return when(is_valid, conv(text, 10, -10).cast("long"))


def login_fields(report: Column) -> dict[str, Column]:
    """Return the typed login columns of a parsed report, with null for missing or invalid fields."""
    return {
        name: _parse_unsigned(report[name], bits).cast(schemas.LOGINS[name].dataType)
        for name, bits in FIELD_BITS.items()
    }


def is_well_formed(report: Column) -> Column:
    """Check that a row's `login_fields` columns are non-null. `user_id` may be null only if it is null in `report`."""
    is_valid = isnotnull("user_id") | report["user_id"].isNull()
    for name in FIELD_BITS:
        if name != "user_id":
            is_valid &= isnotnull(name)
    return is_valid
