"""Small test tables covering edge cases. All users, keys, signatures and models are synthetic."""

import hmac
import json
import random
import struct
import zlib
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from authrisk.schemas import TABLES
from tests.brute_force import basics

MONDAY = 1740960000
BUSY_USER, BUSY_SESSION, BUSY_ADDRESS = 7, 70, 700
LEAF = 2**32 - 1
SIGNING_KEYS = {
    "short": b"made-up key",
    "empty": b"",
    "block": bytes(range(64)),
    "long": bytes(range(200)),
}


def write_input_table(path, name, rows):
    """Write rows (dicts, or tuples in schema order) to one Parquet file with the schema of table `name`."""
    schema = to_arrow_schema(TABLES[name])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_input_tables(input_dir, **tables):
    """Write all input tables to `input_dir`. Tables that are not provided are written empty."""
    for name in TABLES:
        write_input_table(f"{input_dir}/{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def split(left, right, feature, threshold):
    return left, right, feature, threshold, 0.0


def leaf(path_length):
    return LEAF, LEAF, 0, 0.0, path_length


def make_model_file(
    *trees,
    magic=b"ISOF",
    version=1,
    tree_count=None,
    features=6,
    offset=32,
    before=b"",
    after=b"",
):
    nodes = (
        struct.pack("<4I2f", 3 * i, *node)
        for tree in trees
        for i, node in enumerate(tree)
    )
    body = before + b"".join(nodes) + after
    tree_count = len(trees) if tree_count is None else tree_count
    return (
        struct.pack(
            "<4s5I8x", magic, version, tree_count, features, offset, zlib.crc32(body)
        )
        + body
    )


def random_tree(rng, depth):
    num_splits = 2**depth - 1
    splits = [
        split(2 * i + 1, 2 * i + 2, rng.randrange(6), rng.randrange(1, 10) / 10)
        for i in range(num_splits)
    ]
    return splits + [leaf(rng.uniform(1, 14)) for _ in range(num_splits + 1)]


def make_signed_record(seq, payload, key_id="short"):
    signature = hmac.digest(SIGNING_KEYS[key_id], payload, "sha256")
    return {"seq": seq, "key_id": key_id, "payload": payload, "signature": signature}


def pack_profile_record(profile):
    return struct.pack(
        basics.PROFILE_LAYOUT, *(profile[name] for name in basics.PROFILE_FIELDS)
    )


class SkewedTraffic:
    """Generate four weeks of traffic where one user, one session and one IP each make up over a third of their log."""

    def __init__(self, seed=0, size=3000):
        self.chance = random.Random(seed)
        self.size = size
        self.now = MONDAY
        self.users = [0, -1, -(2**63), 2**63 - 1, *range(100, 130)]

    def pick(self, *options):
        return self.chance.choice(options)

    def mostly(self, value, *alternatives, odds=0.02):
        return self.pick(*alternatives) if self.chance.random() < odds else value

    def user(self):
        return self.mostly(
            self.mostly(self.pick(*self.users), BUSY_USER, odds=0.4), None, odds=0.04
        )

    def time(self):
        event_time = self.mostly(
            self.now, self.now - 1, self.now - 70, self.now - 90_000, odds=0.06
        )
        return self.mostly(event_time, None, 0, 0, -1, self.now * 1000)

    def login(self):
        user = self.user()
        # Adjacent user IDs share a device, forming chains. Generic device 1 has too many users to count as a link.
        usual_device = (user or 0) % 1000 * 2654435761 * 977 + self.pick(
            0, 0, 0, 2654435761 * 977 * ((user or 0) % 9 > 0)
        )
        new_device = self.chance.getrandbits(64) - 2**63
        return {
            "user_id": user,
            "timestamp_unix": self.time(),
            "device_hash": self.mostly(
                usual_device,
                new_device,
                new_device,
                1,
                1,
                1,
                usual_device + 2**22,
                odds=0.3,
            ),
            "ip_hash": self.mostly(
                self.pick(BUSY_ADDRESS, self.chance.randrange(20)),
                None,
                -5,
                2**32,
                2**32 - 1,
            ),
            "geo_hash": self.mostly(
                self.pick(1, 77, 77, 77, self.chance.getrandbits(32)), None, -5, 0
            ),
            "failed_attempts": self.mostly(
                self.pick(0, 0, 0, 1, 1, 2, 3, 4), None, -1, 5, 9, 255, 256, odds=0.05
            ),
        }

    def event(self):
        user = self.user()
        session = (
            BUSY_SESSION
            if user == BUSY_USER
            else (user or 0) % 1000 * 100 + (self.now - MONDAY) // 150_000
        )
        return {
            "session_id": self.mostly(
                session, None, 0, BUSY_SESSION, -self.now, odds=0.1
            ),
            "user_id": user,
            "event_code": self.mostly(
                self.pick(0, 1, 1, 2, 3, 4, 5, 6, 6, 6), None, -1, 7
            ),
            "timestamp_unix": self.time(),
            "bytes_transferred": self.mostly(
                self.chance.randrange(1000), None, -1, 2**32 - 1, 2**32 - 1, odds=0.04
            ),
            "endpoint_hash": self.mostly(5, None, 2**32),
        }

    def report(self):
        login = self.login()
        login |= {
            name: login[name] % 2**64
            for name in ("user_id", "device_hash")
            if login[name] is not None
        }
        payload = self.mostly(json.dumps(login).encode(), b"", b"[]", b"\xff", odds=0.1)
        record = make_signed_record(0, payload, self.pick(*SIGNING_KEYS))
        faults = [{"key_id": key} for key in (None, "SHORT", "short ", "destroyed")]
        faults += [
            {"payload": None},
            {"signature": None},
            {"signature": record["signature"][:16]},
        ]
        return record | self.mostly({}, *faults, odds=0.1)

    def profile(self, user):
        bits = self.pick(
            {*basics.bloom_bit_positions(77), 1, 433},
            set(),
            set(self.chance.sample(range(2048), 900)),
            range(2048),
        )
        login_count = self.pick(0, 3, 40)
        return basics.blank_profile(user)(
            login_count=login_count,
            login_hour_mean=self.chance.uniform(0, 23),
            login_hour_variance=login_count * 9.5,
            bytes_per_session_mean=self.pick(-0.0, 1e9 / 7),
            current_risk_score=self.pick(0.0, 0.25, 0.75),
            last_seen_unix=self.pick(0, MONDAY - 5),
            bloom_filter=basics.encode_bloom_filter(
                {1, 433} if user == BUSY_USER else bits
            ),
        )

    def restore(self):
        record = pack_profile_record(
            self.profile(self.pick(BUSY_USER, self.pick(*self.users, 999)))
        )
        return {
            "profile_bytes": self.mostly(
                record, None, b"", record[:319], record + b"more", odds=0.3
            )
        }

    def models(self):
        trees = [random_tree(self.chance, depth) for depth in (3, 4, 2, 5, 1, 4)]
        return {
            "first": make_model_file(*trees[:3]),
            "_odd name/100%.isof": make_model_file(
                *trees[2:], tree_count=3, version=9, after=b"cut"
            ),
            "stump": make_model_file([leaf(6.0)]),
            "never loaded": make_model_file(*trees[4:]),
            "looping": make_model_file([split(1, 0, 0, 0.5), leaf(1.0)]),
            "empty": b"",
            "missing": None,
        }

    def deliveries(self, logs):
        """Deliver logs in batches of 150 sequence numbers with per-log delays, some late rows and one stalled shipper."""
        rng = random.Random(1)
        delivery_rows = [(10**6, "signed_records", 1), (10**6, "LOGINS", 1)]
        delays = {
            "logins": 0,
            "session_events": 1,
            "profile_restores": 0,
            "model_loads": 2,
            "decay_ticks": 1,
        }
        for log, delay in delays.items():
            heartbeats = range(
                149, 3 * self.size - (900 if log == "model_loads" else -150), 150
            )
            delivery_rows += [
                (seq, log, seq // 150 + delay)
                for seq in heartbeats
                if rng.random() < 0.7
            ]
            for seq in sorted(
                {row["seq"] for row in logs[log] if row["seq"] < heartbeats[-1]}
            ):
                is_late = rng.random() < (
                    0.03 if log in ("logins", "session_events") else 0.35
                )
                batch = seq // 150 + delay + is_late * rng.randrange(1, 15)
                delivery_rows += [
                    (seq, log, batch + offset)
                    for offset in rng.choices([[0], [], [0, 0, 25]], [30, 1, 2])[0]
                ]
        return rng.sample(delivery_rows, len(delivery_rows))

    def tables(self):
        models = self.models()
        model_ids = iter(
            [
                "looping",
                "first",
                None,
                "FIRST",
                "stump",
                "missing",
                "_odd name/100%.isof",
                "first",
            ]
            * 99
        )
        row_factories = {
            "logins": (30, self.login),
            "session_events": (55, self.event),
            "signed_records": (12, self.report),
            "profile_restores": (1.5, self.restore),
            "decay_ticks": (0.7, dict),
            "model_loads": (0.4, lambda: {"model_id": next(model_ids)}),
        }
        logs = {name: [] for name in row_factories}
        for i, name in enumerate(
            self.chance.choices(
                list(row_factories),
                [weight for weight, _ in row_factories.values()],
                k=self.size,
            )
        ):
            # Traffic comes in bursts, nearly all at 10:00.
            if i % (self.size // 28) == 0:
                self.now = (
                    MONDAY
                    + i // (self.size // 28) * 86400
                    + self.mostly(10, 2, 23, odds=0.1) * 3600
                )
            self.now += self.pick(0, 0, 1, 1, 2)
            logs[name].append(row_factories[name][1]() | {"seq": 3 * i - 50})
        logs["signed_records"] += [
            row | {"seq": row["seq"] + 601} for row in logs["signed_records"][::9]
        ]
        reviewed_logins = self.chance.choices(
            logs["logins"], k=len(logs["logins"]) // 2
        )
        labels = [
            (
                label_id,
                row["seq"],
                self.mostly(
                    (row["failed_attempts"] or 0) > 2, None, True, False, odds=0.3
                ),
            )
            for label_id, row in zip(count(), reviewed_logins)
        ]
        for name, rows in logs.items():
            if name != "model_loads":
                rows += self.chance.choices(rows, k=len(rows) // 10) + rows[
                    len(rows) // 2 :
                ][:1] * (len(rows) // 4)
            self.chance.shuffle(rows)

        sessions = dict.fromkeys([BUSY_SESSION, 0, 5, *range(10000, 12000, 100)])
        return logs | {
            "user_profiles": [
                self.profile(user) for user in [BUSY_USER, 998, *self.users[::2]]
            ],
            "session_states": [
                (
                    key,
                    self.pick(0, 1, 16),
                    self.pick(0.0, 0.1),
                    self.pick(0, MONDAY + 35_999),
                )
                for key in sessions
            ],
            "stored_actions": [
                (
                    -100 - i,
                    self.pick(BUSY_SESSION, 0, 6, self.pick(*sessions)),
                    100,
                    i % 9 - 1,
                    MONDAY,
                    None,
                    5,
                )
                for i in range(120)
            ],
            "token_buckets": [
                (
                    user,
                    self.pick(0.9999999, 2.0, 5000.0, -40.5),
                    self.pick(0, MONDAY + 35_999, MONDAY + 80_000),
                )
                for user in [BUSY_USER, 998, *self.users[1:]]
            ],
            "log_deliveries": self.deliveries(logs),
            "login_labels": [*labels, (-1, 10**9, True)],
            "model_files": list(models.items()),
            "signing_keys": [
                *SIGNING_KEYS.items(),
                ("destroyed", None),
                ("unused", b"made-up spare"),
            ],
            "engine_configs": [
                ("plain", "first", 0.3, 0.5, 0.1, 21600),
                ("same model", "first", 0.0, 1.0, 1.0, 10**9),
                ("rules", "", 0.3, 0.3, 0.5, 60),
                ("unsafe model", "looping", 0.2, 0.6, 0.0, 0),
                ("swapped", None, 0.7, 0.4, None, 5),
                ("not a number", "stump", 0.3, float("nan"), float("nan"), 5),
            ],
        }
