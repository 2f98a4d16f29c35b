"""Row-by-row reference implementation of ingestion, scoring and state updates."""

import struct
from functools import cache, cached_property
from itertools import groupby

import pyarrow.parquet as pq
from numpy import float32 as f32

from tests.brute_force import basics
from tests.brute_force.basics import (
    Record,
    bloom_bit_positions,
    day_of,
    decode_bloom_filter,
    encode_bloom_filter,
    group_by,
    hour_of,
    users_of,
)


def arrival(row):
    return row.seq


def format_profile(profile):
    return profile(bloom_hex=profile.bloom_filter.hex())


class Engine:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def table(self, name):
        rows = [
            Record(row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        is_log = rows and "seq" in rows[0] and name != "log_deliveries"
        return (
            sorted({row.seq: row for row in rows}.values(), key=arrival)
            if is_log
            else rows
        )

    def keyed(self, name, key):
        return {row[key]: row for row in self.table(name)}

    # Ingestion

    def _checked(self, name, required_columns, limits):
        for row in self.table(name):
            if any(row[column] is None for column in required_columns):
                yield row(status="missing_field", event_day=None)
            elif any(
                not 0 <= (row[column] or 0) < limit for column, limit in limits.items()
            ):
                yield row(status="out_of_range", event_day=None)
            else:
                yield row(status="accepted", event_day=day_of(row.timestamp_unix))

    def ingest_logins(self):
        limits = {
            "timestamp_unix": 2**32,
            "ip_hash": 2**32,
            "geo_hash": 2**32,
            "failed_attempts": 256,
        }
        return list(self._checked("logins", ["device_hash", *limits], limits))

    def ingest_session_events(self):
        limits = dict.fromkeys(
            ["timestamp_unix", "bytes_transferred", "endpoint_hash"], 2**32
        )
        event_types = {None: None, **dict(enumerate(basics.EVENT_TYPES))}
        rows = self._checked("session_events", ["event_code", "timestamp_unix"], limits)
        return [
            row(event_type=event_types.get(row.event_code, "OTHER")) for row in rows
        ]

    @cached_property
    def logins(self):
        return [row for row in self.ingest_logins() if row.status == "accepted"]

    @cached_property
    def events(self):
        return [row for row in self.ingest_session_events() if row.status == "accepted"]

    @cached_property
    def restores(self):
        valid_rows = (
            row
            for row in self.table("profile_restores")
            if len(row.profile_bytes or b"") >= 320
        )
        unpack = struct.Struct(basics.PROFILE_LAYOUT).unpack_from
        return [
            Record(zip(basics.PROFILE_FIELDS, unpack(row.profile_bytes)), seq=row.seq)
            for row in valid_rows
        ]

    # Signed reports and rate limits

    def verify_signatures(self):
        keys = {row.key_id: row.key_bytes for row in self.table("signing_keys")}
        return [
            row(status=basics.signature_status(row, keys))
            for row in self.table("signed_records")
        ]

    def ingest_signed_logins(self):
        seen = set()
        null_fields = dict.fromkeys(basics.REPORT_BITS)
        for row in self.verify_signatures():
            if row.status != "valid":
                yield row(status="unverified", **null_fields)
            elif (row.key_id, row.payload) in seen:
                yield row(status="replayed", **null_fields)
            else:
                seen.add((row.key_id, row.payload))
                login = basics.read_report(row.payload)
                yield (
                    row(status="accepted", **login)
                    if login
                    else row(status="malformed", **null_fields)
                )

    def signing_key_audit(self):
        keys = self.keyed("signing_keys", "key_id")
        records = group_by(self.verify_signatures(), "key_id")
        for key_id in {*keys, *records} - {None}:
            valid = [row for row in records[key_id] if row.status == "valid"]
            yield Record(
                key_id=key_id,
                key_usable=key_id in keys and keys[key_id].key_bytes is not None,
                record_count=len(records[key_id]),
                valid_count=len(valid),
                mismatch_count=sum(row.status == "mismatch" for row in records[key_id]),
                replay_count=len(valid) - len({row.payload for row in valid}),
                last_valid_seq=max(map(arrival, valid), default=None),
            )

    def guarded_login_scoring(self):
        requests = basics.simulate_token_buckets(
            [row for row in self.ingest_signed_logins() if row.status == "accepted"],
            "ip_hash",
        )
        scored = self.decide(
            self.play([row for row in requests if row.allowed])[0], self.model_at
        )
        null_fields = dict.fromkeys(scored[0] if scored else [])
        return scored + [
            Record(null_fields | row, decision="THROTTLED")
            for row in requests
            if not row.allowed
        ]

    def rate_limit(self):
        return basics.simulate_token_buckets(self.events, "user_id")

    def resume_rate_limit(self):
        return basics.simulate_token_buckets(
            self.events, "user_id", 3, 0.1, self.table("token_buckets")
        )

    def stream_rate_limit(self):
        return basics.simulate_token_buckets(self.logins, "ip_hash")

    # Models

    def validate_forests(self):
        for row in self.table("model_files"):
            verdict, trees = basics.parse_forest(row.file_bytes)
            yield row(
                verdict=verdict,
                trees=trees,
                tree_count=trees and len(trees),
                node_count=trees and sum(map(len, trees)),
            )

    @cached_property
    def forests(self):
        return {row.model_id: row.trees for row in self.validate_forests() if row.trees}

    def import_forests(self):
        fields = [
            "left_child",
            "right_child",
            "feature_index",
            "threshold",
            "path_length",
        ]
        return [
            Record(
                zip(fields, node), model_id=model_id, tree_id=tree_id, node_pos=node_pos
            )
            for model_id, trees in self.forests.items()
            for tree_id, tree in enumerate(trees)
            for node_pos, node in enumerate(tree)
        ]

    def loads_before(self, seq):
        state = Record(model_id=None, load_seq=None, failed_loads=0)
        for load in self.table("model_loads"):
            if load.seq < seq and load.model_id in self.forests:
                state = Record(
                    model_id=load.model_id, load_seq=load.seq, failed_loads=0
                )
            elif load.seq < seq:
                state["failed_loads"] += 1
        return state

    def model_at(self, seq):
        return self.loads_before(seq).model_id

    @cached_property
    def current_model(self):
        return self.model_at(2**63)

    def model_as_of(self):
        return [self.loads_before(row.seq)(seq=row.seq) for row in self.logins]

    def forest_score(self):
        return (
            self.decide(self.login_features(), lambda _: self.current_model)
            if self.current_model
            else []
        )

    # Logins and profiles

    def play(
        self, logins=(), actions=(), restores=(), ticks=(), stored=(), order=arrival
    ):
        """Replay all rows in order and return the enriched login and restore history, and the final profiles."""
        rows_by_kind = {
            "login": logins,
            "action": actions,
            "restore": restores,
            "tick": ticks,
        }
        profiles = {row.user_id: row() for row in stored}
        history = []
        for row in sorted(
            (row(kind=kind) for kind, rows in rows_by_kind.items() for row in rows),
            key=order,
        ):
            if row.kind == "tick":
                for profile in profiles.values():
                    profile["current_risk_score"] = f32(
                        profile.current_risk_score
                    ) * f32(0.9)
                continue
            profile = profiles.get(row.user_id) or basics.blank_profile(row.user_id)
            if row.kind == "restore":
                profile = row(count_before=profile.login_count, restore_seq=row.seq)
                history.append(profile)
            elif row.kind == "action":
                profile = profile(current_risk_score=row.score)
            else:
                seen_bits = decode_bloom_filter(profile.bloom_filter)
                device_bits = bloom_bit_positions(row.device_hash)
                location_bits = bloom_bit_positions(row.geo_hash)
                hour = hour_of(row.timestamp_unix)
                count = profile.login_count % 2**64 + 1
                hour_mean = (
                    profile.login_hour_mean + (hour - profile.login_hour_mean) / count
                )
                sum_sq_dev = profile.login_hour_variance + (
                    hour - profile.login_hour_mean
                ) * (hour - hour_mean)
                stats = {
                    "login_count": basics.to_signed_int64(count),
                    "login_hour_mean": hour_mean,
                    "login_hour_variance": sum_sq_dev,
                }
                profile = profile(
                    bloom_filter=encode_bloom_filter(
                        seen_bits | device_bits | location_bits
                    ),
                    **stats,
                )
                history.append(
                    self._with_history(
                        row(
                            known_device=device_bits <= seen_bits,
                            known_location=location_bits <= seen_bits,
                            **stats,
                        )
                    )
                )
            if row.user_id is not None:
                profiles[row.user_id] = profile
        return history, [format_profile(profile) for profile in profiles.values()]

    @staticmethod
    def _with_history(login):
        if login.user_id is None:
            return basics.with_rules(login(login_count=None, point=None))
        features = [float(f32(float(value))) for value in basics.exact_features(login)]
        return basics.with_rules(
            login(point=features, **dict(zip(basics.FEATURES, features)))
        )

    def decide(self, history, model_at):
        decisions = []
        for row in history:
            model_id = model_at(row.seq)
            ml_score = (
                basics.anomaly_score(self.forests[model_id], row.point)
                if model_id and row.point
                else f32(0)
            )
            result = basics.outcome(
                min(f32(1), f32(0.6) * row.rule_score + f32(0.4) * ml_score)
            )
            decisions.append(
                row(
                    source="login",
                    session_id=None,
                    model_id=model_id,
                    ml_score=ml_score,
                    **result,
                )
            )
        return decisions

    @cache
    def novelty_flags(self):
        return self.play(self.logins)[0]

    login_rule_score = novelty_flags

    def local_time_risk(self):
        return [
            basics.with_rules(row, "America/New_York") for row in self.novelty_flags()
        ]

    def login_features(self):
        return [row for row in self.novelty_flags() if row.user_id is not None]

    @cache
    def score_logins(self):
        return self.decide(self.novelty_flags(), self.model_at)

    @cache
    def under_model(self, model_id):
        return self.decide(self.novelty_flags(), lambda _: model_id)

    def score_logins_without_model(self):
        return self.under_model(None)

    @cached_property
    def resumed(self):
        return self.play(self.logins, stored=self.table("user_profiles"))[0]

    def resume_login_scoring(self):
        return self.decide(self.resumed, self.model_at)

    def stream_logins(self):
        return self.decide(self.resumed, lambda _: self.current_model)

    def running_login_stats(self):
        return [row for row in self.resumed if row.user_id is not None]

    def login_hour_stats(self):
        return [
            row(bits_set=len(decode_bloom_filter(row.bloom_filter)))
            for row in self.play(self.logins)[1]
        ]

    seen_filter = login_hour_stats

    def build_profiles(self):
        return self.play(self.logins, self.risk_velocity())[1]

    def update_profiles(self):
        stored = self.keyed("user_profiles", "user_id")
        active_users = users_of(self.logins + self.risk_velocity())
        for row in self.play(self.logins, self.resumed_actions, stored=stored.values())[
            1
        ]:
            yield row(
                merge_action=(
                    "kept"
                    if row.user_id not in active_users
                    else "updated" if row.user_id in stored else "inserted"
                )
            )

    def replay_engine_profiles(self):
        ticks = self.table("decay_ticks")
        stored = self.table("user_profiles")
        return self.play(
            self.logins, self.resumed_actions, self.restores, ticks, stored
        )[1]

    @cached_property
    def by_user(self):
        logs = (
            self.logins,
            self.resumed_actions,
            self.restores,
            self.table("user_profiles"),
        )
        return [group_by(log, "user_id") for log in logs]

    def profile_from(self, user_id, predicate):
        """Return a user's profile after replaying only rows matching `predicate`, or None if there is no profile."""
        *logs, stored = (rows[user_id] for rows in self.by_user)
        profiles = self.play(
            *(filter(predicate, log) for log in (*logs, self.table("decay_ticks"))),
            stored,
        )[1]
        return profiles[0] if profiles else None

    @cached_property
    def attacks(self):
        reviews = sorted(self.table("login_labels"), key=lambda row: row.label_id)
        latest_labels = {
            row.login_seq: row.is_attack for row in reviews if row.is_attack is not None
        }
        return [
            row
            for row in self.logins
            if row.user_id is not None and latest_labels.get(row.seq)
        ]

    def export_profiles_as_of(self):
        for attack in self.attacks:
            profile = self.profile_from(
                attack.user_id, lambda row: row.seq < attack.seq
            )
            default_profile = format_profile(basics.blank_profile(attack.user_id))
            yield (profile or default_profile)(
                request_seq=attack.seq, has_profile=profile is not None
            )

    def repair_poisoned_profiles(self):
        last_restore_seq = {row.user_id: row.seq for row in self.restores}
        attacks_since_restore = (
            row
            for row in self.attacks
            if row.seq > last_restore_seq.get(row.user_id, -(2**63))
        )
        for user_id, attacks in group_by(attacks_since_restore, "user_id").items():
            current_profile = self.profile_from(user_id, bool)
            default_profile = format_profile(basics.blank_profile(user_id))
            repaired = (
                self.profile_from(user_id, lambda row: row not in attacks)
                or default_profile
            )
            bits, devices = decode_bloom_filter(repaired.bloom_filter), {
                row.device_hash for row in attacks
            }
            yield repaired(
                attacks_removed=len(attacks),
                bits_cleared=len(
                    decode_bloom_filter(current_profile.bloom_filter) - bits
                ),
                attack_devices=len(devices),
                devices_still_known=sum(
                    bloom_bit_positions(device) <= bits for device in devices
                ),
            )

    @cached_property
    def replayed(self):
        return group_by(
            self.play(
                self.logins, restores=self.restores, stored=self.table("user_profiles")
            )[0],
            "kind",
        )

    def replay_engine_decisions(self):
        return (
            self.decide(self.replayed["login"], self.model_at)
            + self.resume_session_scoring()
        )

    def audit_profile_restores(self):
        applied = {row.seq: row for row in self.replayed["restore"]}
        for request in self.table("profile_restores"):
            if row := applied.get(request.seq):
                rolled_back = row.login_count % 2**64 < row.count_before % 2**64
                yield row(
                    applied=True, count_after=row.login_count, rolled_back=rolled_back
                )
            else:
                yield request(
                    applied=False,
                    user_id=None,
                    count_before=None,
                    count_after=None,
                    rolled_back=None,
                )

    def restore_profiles(self):
        return self.play(
            restores=self.restores,
            stored=[row(restore_seq=None) for row in self.table("user_profiles")],
        )[1]

    def _with_stored_profile(self, rows):
        stored = self.keyed("user_profiles", "user_id")
        for row in rows:
            yield row(
                **stored.get(row.user_id) or basics.blank_profile(row.user_id),
                has_profile=row.user_id in stored,
            )

    def attach_profiles(self):
        return self._with_stored_profile(self.events)

    def export_profiles(self):
        for row in self._with_stored_profile(
            Record(user_id=user_id) for user_id in users_of(self.logins)
        ):
            record = struct.pack(
                basics.PROFILE_LAYOUT, *(row[name] for name in basics.PROFILE_FIELDS)
            )
            yield row(is_stored=row.has_profile, record_hex=record.hex())

    def known_in_profile(self):
        for row in self._with_stored_profile(self.logins):
            seen_bits = decode_bloom_filter(row.bloom_filter)
            row = row(
                known_device=bloom_bit_positions(row.device_hash) <= seen_bits,
                known_location=bloom_bit_positions(row.geo_hash) <= seen_bits,
            )
            if not (row.known_device and row.known_location):
                yield row

    # Sessions

    def score_actions(self, events, stored=(), order=arrival):
        states = {
            row.session_id: (f32(row.last_score), row.last_event_time)
            for row in stored
            if row.event_count
        }
        scored = []
        for row in sorted(events, key=order):
            row = row(source="session", ml_score=0.0)
            if row.session_id is None or row.user_id is None:
                scored.append(row(rule_score=0.0, **basics.outcome(f32(1))))
                continue
            base_score, (previous_score, previous_time) = basics.EVENT_TYPE_RISK[
                row.event_type
            ], states.get(row.session_id, (None, None))
            elapsed = (
                None if previous_time is None else row.timestamp_unix - previous_time
            )
            velocity = (
                sorted([f32(0), (base_score - previous_score) / f32(elapsed), f32(1)])[
                    1
                ]
                if previous_time and elapsed > 0
                else f32(0)
            )
            row = row(
                base_score=base_score,
                rule_score=base_score,
                previous_score=previous_score,
                elapsed_seconds=elapsed,
                velocity=velocity,
            )
            scored.append(row(**basics.outcome(base_score + f32(0.3) * velocity)))
            states[row.session_id] = base_score, row.timestamp_unix
        return scored

    @cache
    def score_session_events(self):
        return self.score_actions(self.events)

    @cache
    def risk_velocity(self):
        return [row for row in self.score_session_events() if "velocity" in row]

    @cache
    def resume_session_scoring(self):
        return self.score_actions(self.events, self.table("session_states"))

    @cached_property
    def resumed_actions(self):
        return [row for row in self.resume_session_scoring() if "velocity" in row]

    def final_session_state(self):
        states = self.keyed("session_states", "session_id")
        for row in self.risk_velocity():
            count = (
                states[row.session_id].event_count if row.session_id in states else 0
            )
            states[row.session_id] = row(
                event_count=min(count + 1, 16),
                last_score=row.base_score,
                last_event_time=row.timestamp_unix,
            )
        return states.values()

    def attach_session_state(self):
        states = self.keyed("session_states", "session_id")
        default_state = Record(event_count=0, last_score=0.0, last_event_time=0)
        return [
            row(
                **states.get(row.session_id, default_state),
                has_state=row.session_id in states,
            )
            for row in self.events
        ]

    def recent_events(self, stored=()):
        for rows in group_by([*stored, *self.risk_velocity()], "session_id").values():
            yield from (
                row(recency=rank) for rank, row in enumerate(reversed(rows[-16:]), 1)
            )

    def resume_recent_events(self):
        event_types = dict(enumerate(basics.EVENT_TYPES))
        stored = self.table("stored_actions")
        return self.recent_events(
            row(event_type=event_types.get(row.event_code, "OTHER")) for row in stored
        )

    def stream_session_expiry(self):
        for session_id, rows in group_by(self.risk_velocity(), "session_id").items():
            windows, max_event_time = [], None
            for row in rows:
                if not windows or row.timestamp_unix > max_event_time + 1800:
                    windows = [*windows, []]
                    max_event_time = row.timestamp_unix
                windows[-1].append(row)
                max_event_time = max(max_event_time, row.timestamp_unix)
            for window in windows:
                timestamps = [row.timestamp_unix for row in window]
                yield Record(
                    session_id=session_id,
                    first_seq=window[0].seq,
                    event_count=len(window),
                    start_time=min(timestamps),
                    end_time=max(timestamps),
                    peak_score=max(row.score for row in self.score_actions(window)),
                    last_score=window[-1].base_score,
                    last_event_time=timestamps[-1],
                )

    # Current risk

    def latest_risk(self):
        latest_events = {row.user_id: row for row in self.risk_velocity()}.values()
        return [
            row(
                last_seq=row.seq,
                last_event_time=row.timestamp_unix,
                current_risk_score=row.score,
            )
            for row in latest_events
        ]

    def decay_risk(self):
        stored = [row(last_seq=-(2**63)) for row in self.table("user_profiles")]
        for row in {row.user_id: row for row in stored + self.latest_risk()}.values():
            ticks = sum(tick.seq > row.last_seq for tick in self.table("decay_ticks"))
            start_score = row.current_risk_score
            yield row(
                start_score=start_score,
                ticks=ticks,
                decayed_score=float(start_score) * 0.9**ticks,
            )

    def user_risk_history(self):
        for rows in group_by(self.risk_velocity(), "user_id").values():
            runs = [list(run) for _, run in groupby(rows, lambda row: row.risk_level)]
            for run, next_run in zip(runs, [*runs[1:], None]):
                peak_score = max(row.score for row in run)
                yield run[0](
                    from_seq=run[0].seq,
                    to_seq=next_run and next_run[0].seq,
                    event_count=len(run),
                    peak_score=peak_score,
                )

    stream_session_events = resume_session_scoring
    stream_model_swap = score_logins
    stream_engine_decisions = replay_engine_decisions
    stream_user_risk = decay_risk
    stream_profile_upserts = update_profiles
    stream_signed_ingest = ingest_signed_logins
