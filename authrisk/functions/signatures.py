"""HMAC-SHA256 (RFC 2104) implemented with Spark's built-in SHA-256.

Padded keys are as sensitive as raw keys. Keep both in table columns: a literal would be exposed in query plans.
Spark does not compare bytes in constant time, so use this for auditing logs, not for serving live requests.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    length,
    lit,
    lpad,
    regexp_extract_all,
    rpad,
    sha2,
    transform,
    unhex,
    when,
)

# The SHA-256 block size, and the ipad and opad bytes from RFC 2104.
BLOCK_BYTES = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def sha256(data: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `data`."""
    return unhex(sha2(data, 256))


def padded_key(key: Column, pad: int) -> Column:
    """Zero-pad `key` to one block and XOR each byte with `pad`. Keys longer than a block are hashed first."""
    block = rpad(
        F.hex(when(length(key) > BLOCK_BYTES, sha256(key)).otherwise(key)),
        2 * BLOCK_BYTES,
        "0",
    )
    xored_bytes = transform(
        regexp_extract_all(block, lit("(..)")),
        lambda byte: lpad(
            F.hex(conv(byte, 16, 10).cast("int").bitwiseXOR(pad)), 2, "0"
        ),
    )
    return unhex(array_join(xored_bytes, ""))


def hmac_sha256(inner_key: Column, outer_key: Column, message: Column) -> Column:
    """Compute the HMAC of `message`, given the key already padded with `INNER_PAD` and with `OUTER_PAD`."""
    return sha256(concat(outer_key, sha256(concat(inner_key, message))))
