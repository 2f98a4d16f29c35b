"""Reference implementations of log merging, rescoring and state expiration, one batch and one id at a time."""

from functools import cache

from tests.brute_force.basics import Record, group_by
from tests.brute_force.engine import Engine

MERGED_LOGS = [
    "logins",
    "session_events",
    "profile_restores",
    "model_loads",
    "decay_ticks",
]


class FilteredEngine(Engine):
    """Engine that reads the tables of `whole`, excluding the `missing` rows."""

    def __init__(self, whole, missing):
        self.whole = whole
        self.missing = {(row.log_name, row.seq) for row in missing}

    @cache
    def table(self, name):
        return [
            row
            for row in self.whole.table(name)
            if (name, row.get("seq")) not in self.missing
        ]


class Maintenance(Engine):
    @cache
    def stream_merge_logs(self, max_lag=float("inf")):
        rows_by_log = {log: self.keyed(log, "seq") for log in MERGED_LOGS}
        batches = group_by(
            (
                row
                for row in self.table("log_deliveries")
                if row.log_name in rows_by_log
            ),
            "batch_no",
        )
        max_seq_by_log, calls, buffered, watermark, released_count = (
            {},
            {},
            [],
            float("-inf"),
            0,
        )
        for batch_no in sorted(batches):
            for entry in batches[batch_no]:
                key, row = (entry.seq, entry.log_name), rows_by_log[entry.log_name].get(
                    entry.seq
                )
                max_seq_by_log[entry.log_name] = max(
                    entry.seq, max_seq_by_log.get(entry.log_name, entry.seq)
                )
                if row and key not in calls:
                    status = "out_of_order" if entry.seq <= watermark else "held"
                    calls[key] = entry(
                        **row,
                        landed_batch=batch_no,
                        status=status,
                        released_batch=None,
                        call_no=None,
                    )
                    buffered += [key] * (status == "held")
            if len(max_seq_by_log) == len(rows_by_log):
                watermark = min(max_seq_by_log.values())
            watermark = max(watermark, max(max_seq_by_log.values()) - max_lag)
            for key in sorted(key for key in buffered if key[0] <= watermark):
                released_count += 1
                calls[key].update(
                    status="released", released_batch=batch_no, call_no=released_count
                )
            buffered = [key for key in buffered if key[0] > watermark]
        return list(calls.values())

    def lag_limit_sizing(self):
        def count_late(calls, log):
            return sum(
                row.status == "out_of_order" for row in calls if row.log_name == log
            )

        for log, calls in group_by(self.stream_merge_logs(), "log_name").items():
            for power in range(63):
                late_count = count_late(self.stream_merge_logs(2**power), log)
                extra_late_count = late_count - count_late(calls, log)
                yield Record(
                    log_name=log,
                    most_lag=2**power,
                    calls=len(calls),
                    out_of_order=late_count,
                    given_up=extra_late_count,
                )
                if not extra_late_count:
                    break

    def stream_merged_engine(self):
        released_keys = {
            (row.log_name, row.seq)
            for row in self.stream_merge_logs()
            if row.status == "released"
        }
        log_rows = (row(log_name=log) for log in MERGED_LOGS for row in self.table(log))
        live_engine = FilteredEngine(
            self,
            (row for row in log_rows if (row.log_name, row.seq) not in released_keys),
        )
        return live_engine.replay_engine_decisions()

    def rescore_out_of_order(self):
        live_engine = FilteredEngine(
            self,
            (row for row in self.stream_merge_logs() if row.status == "out_of_order"),
        )
        live_decisions = {
            (row.source, row.seq): row for row in live_engine.replay_engine_decisions()
        }
        for row in self.replay_engine_decisions():
            if (live_row := live_decisions.get((row.source, row.seq))) is None:
                yield row(outcome="recovered", live_decision=None, live_score=None)
            elif live_row.decision != row.decision:
                yield row(
                    outcome="changed",
                    live_decision=live_row.decision,
                    live_score=live_row.score,
                )

    def retire_idle_state(self, as_of_unix=1743379200):
        def evaluate_ttl(store, state_id, timestamps, ttl_days, action_count=None):
            row = Record(
                store=store,
                state_id=state_id,
                last_active=max(timestamps),
                action_count=action_count,
            )
            return row(retired=max(timestamps) < as_of_unix - ttl_days * 86400)

        actions = self.table("stored_actions") + self.risk_velocity()
        stored_states = self.table("session_states")
        by_user = group_by(actions + self.logins, "user_id")
        by_session = group_by(actions + stored_states, "session_id")
        for profile in self.replay_engine_profiles():
            timestamps = [
                profile.last_seen_unix,
                *(row.timestamp_unix for row in by_user[profile.user_id]),
            ]
            yield evaluate_ttl("profile", profile.user_id, timestamps, 21)
        recent_events = group_by(self.resume_recent_events(), "session_id")
        for session_id in {
            *recent_events,
            *(row.session_id for row in self.final_session_state()),
        }:
            timestamps = [
                row.get("timestamp_unix", row.get("last_event_time"))
                for row in by_session[session_id]
            ]
            yield evaluate_ttl(
                "session", session_id, timestamps, 7, len(recent_events[session_id])
            )
