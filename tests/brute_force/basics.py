"""Row-level helpers shared by the reference implementations."""

import hmac
import json
import math
import struct
import zlib
from collections import defaultdict
from datetime import UTC, datetime
from fractions import Fraction
from graphlib import CycleError, TopologicalSorter
from zoneinfo import ZoneInfo

from numpy import float32 as f32

EVENT_TYPES = [
    "LOGIN",
    "API_CALL",
    "FILE_DOWNLOAD",
    "PASSWORD_CHANGE",
    "ADMIN_ACTION",
    "DATA_EXPORT",
    "FAILED_AUTH",
]
EVENT_TYPE_RISK = dict(
    zip([*EVENT_TYPES, "OTHER"], map(f32, [0.1, 0, 0.2, 0.3, 0.4, 0.5, 0.6, 0.1]))
)
FEATURES = ["f_hour", "f_failed", "f_device", "f_geo", "f_ip", "f_count"]
FACTOR_WEIGHTS = {
    "time_risk": 0.25,
    "attempt_risk": 0.3,
    "device_risk": 0.25,
    "location_risk": 0.2,
}
REPORT_BITS = {
    "user_id": 64,
    "timestamp_unix": 32,
    "device_hash": 64,
    "ip_hash": 32,
    "geo_hash": 32,
    "failed_attempts": 8,
}
PROFILE_LAYOUT = "<qddqddf4xq256s"
PROFILE_FIELDS = [
    "user_id",
    "login_hour_mean",
    "login_hour_variance",
    "login_count",
    "bytes_per_session_mean",
    "bytes_per_session_variance",
    "current_risk_score",
    "last_seen_unix",
    "bloom_filter",
]


class Record(dict):
    """A row with attribute access. Calling it returns a copy with the given fields added or replaced."""

    __getattr__ = dict.__getitem__

    def __call__(self, **fields):
        return Record(self, **fields)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def users_of(rows):
    return {row.user_id for row in rows} - {None}


def hour_of(unix_seconds, timezone="UTC"):
    return datetime.fromtimestamp(unix_seconds, ZoneInfo(timezone)).hour


def day_of(unix_seconds):
    return datetime.fromtimestamp(unix_seconds, UTC).date()


def mean(values):
    values = list(map(float, values))
    return math.fsum(values) / len(values) if values else None


def exact_moments(values):
    """Return the mean and sum of squared deviations of integer values, as exact fractions."""
    count, total = len(values), sum(values)
    return Fraction(total, count), sum(value * value for value in values) - Fraction(
        total * total, count
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def bloom_bit_positions(value):
    unsigned = value % 2**64
    return {unsigned % 2048, unsigned // 2048 % 2048, unsigned * 2654435761 % 2048}


def decode_bloom_filter(filter_bytes):
    return {
        bit
        for bit, digit in enumerate(
            reversed(f"{int.from_bytes(filter_bytes, 'little'):b}")
        )
        if digit == "1"
    }


def encode_bloom_filter(bits):
    return sum(2**bit for bit in bits).to_bytes(256, "little")


def blank_profile(user_id):
    return Record(
        zip(PROFILE_FIELDS, [user_id, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0, bytes(256)])
    )


def outcome(score, mfa_threshold=0.3, block_threshold=0.5):
    return {
        "score": score,
        "decision": ["ALLOW", "MFA_REQUIRED", "BLOCK"][
            sum(
                score >= f32(threshold)
                for threshold in (mfa_threshold, block_threshold)
            )
        ],
        "risk_level": ["LOW", "MEDIUM", "HIGH", "CRITICAL"][
            sum(score >= f32(threshold) for threshold in (0.3, 0.6, 0.8))
        ],
        "reason_code": 0,
    }


def with_rules(login, timezone="UTC"):
    hour = hour_of(login.timestamp_unix, timezone)
    login = login(
        local_hour=hour,
        time_risk=f32(([1] * 6 + [0.5] * 3 + [0] * 10 + [0.3] * 4 + [1])[hour]),
        attempt_risk=f32([0, 0.3, 0.3, 0.7, 0.7, 1][min(login.failed_attempts, 5)]),
        device_risk=f32(0 if login.known_device else 1),
        location_risk=f32(0 if login.known_location else 0.5),
    )
    terms = [login[name] * f32(weight) for name, weight in FACTOR_WEIGHTS.items()]
    return login(terms=terms, rule_score=terms[0] + terms[1] + terms[2] + terms[3])


def exact_features(login):
    hashes = [
        Fraction(login[name] % 2**64 % 1000, 1000)
        for name in ("device_hash", "geo_hash", "ip_hash")
    ]
    hour = Fraction(hour_of(login.timestamp_unix), 23)
    return [
        hour,
        Fraction(login.failed_attempts, 10),
        *hashes,
        Fraction(login.login_count % 2**64, 100),
    ]


def parse_forest(file_bytes):
    """Return a model file's validation status and its trees as lists of (left, right, feature, threshold, path length)."""
    if file_bytes is None or len(file_bytes) < 56:
        return "too_short", None
    _, tree_count, feature_count, _, checksum = struct.unpack("<5I", file_bytes[4:24])
    trees = []
    for node_id, left, *rest in struct.iter_unpack(
        "<4I2f", file_bytes[32 : len(file_bytes) - (len(file_bytes) - 32) % 24]
    ):
        if node_id == 0:
            trees.append([])
        if trees:
            trees[-1].append(
                (None, None, None, None, rest[3])
                if left == 2**32 - 1
                else (left, *rest[:3], None)
            )
    error_checks = {
        "bad_magic": file_bytes[:4] != b"ISOF",
        "bad_feature_count": feature_count != 6,
        "bad_checksum": zlib.crc32(file_bytes[32:]) != checksum,
        "bad_tree_count": not 1 <= tree_count <= len(trees),
        "bad_nodes": not all(map(_is_valid_tree, trees[:tree_count])),
    }
    return next(
        ((error, None) for error, failed in error_checks.items() if failed),
        ("valid", trees[:tree_count]),
    )


def _is_valid_tree(tree):
    try:
        TopologicalSorter(
            {
                node_id: node[:2]
                for node_id, node in enumerate(tree)
                if node[0] is not None
            }
        ).prepare()
    except CycleError:
        return False
    return all(
        (
            math.isfinite(path_length)
            if left is None
            else max(left, right) < len(tree)
            and feature < 6
            and math.isfinite(threshold)
        )
        for left, right, feature, threshold, path_length in tree
    )


def find_leaf(tree, features):
    node_id = 0
    while tree[node_id][0] is not None:
        left, right, feature, threshold, _ = tree[node_id]
        node_id = left if features[feature] < threshold else right
    return node_id


def anomaly_score(trees, features):
    mean_path_length = sum(tree[find_leaf(tree, features)][4] for tree in trees) / len(
        trees
    )
    return f32(
        2 ** (-mean_path_length / (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256))
    )


def simulate_token_buckets(
    requests, key, capacity=3, refill_rate=0.125, stored_buckets=()
):
    """Rate-limit requests in input order, adding `allowed` and `tokens_after`. Requests with a null key are dropped."""
    buckets = {row.key: (f32(row.tokens), row.last_refill) for row in stored_buckets}
    results = []
    for request in requests:
        if request[key] is not None:
            tokens, last_refill = buckets.get(request[key], (f32(capacity), 0))
            tokens = min(
                f32(capacity),
                tokens + f32(request.timestamp_unix - last_refill) * f32(refill_rate),
            )
            results.append(
                request(
                    allowed=bool(tokens >= 1), tokens_after=tokens - f32(tokens >= 1)
                )
            )
            buckets[request[key]] = results[-1].tokens_after, request.timestamp_unix
    return results


def signature_status(record, keys):
    if keys.get(record.key_id) is None:
        return "unknown_key"
    if record.payload is None or record.signature is None:
        return "incomplete"
    return (
        "valid"
        if hmac.digest(keys[record.key_id], record.payload, "sha256")
        == record.signature
        else "mismatch"
    )


def read_report(payload):
    """Parse a login from a JSON payload, or return None if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload.decode(),
            parse_int=lambda text: int(text) if text.isdigit() else -1,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    login = {}
    for name, bits in REPORT_BITS.items():
        value = parsed.get(name)
        if type(value) is int and 0 <= value < 2**bits:
            login[name] = value - 2**64 * (value >= 2**63)
        elif name == "user_id" and value is None:
            login[name] = None
        else:
            return None
    return login
