"""Brute-force reference implementation of threat detection, comparing every relevant pair of rows."""

import math
from itertools import groupby, pairwise

from tests.brute_force.basics import Record, exact_moments, group_by, users_of
from tests.brute_force.engine import Engine


def by_clock(row):
    return row.timestamp_unix, row.seq


def volume(rows):
    return sum(row.bytes_transferred or 0 for row in rows)


def detect_outlier(value, history):
    """Return baseline stats and z-score if `value` is over three standard deviations from the `history` mean."""
    mean, sum_sq_dev = exact_moments(history)
    if sum_sq_dev > 0 and (value - mean) ** 2 > 9 * sum_sq_dev / len(history):
        z_score = float(value - mean) / math.sqrt(sum_sq_dev / len(history))
        return {
            "history_count": len(history),
            "history_mean": float(mean),
            "z_score": z_score,
        }
    return None


class Threats(Engine):
    def password_spray_sources(self):
        groups = group_by(
            self.logins, lambda row: (row.ip_hash, row.timestamp_unix // 3600)
        )
        for (ip_hash, hour), rows in groups.items():
            failing_logins = [row for row in rows if row.failed_attempts]
            if (
                len(users_of(failing_logins)) >= 5
                and len(failing_logins) >= len(rows) / 2
            ):
                yield Record(
                    ip_hash=ip_hash,
                    hour_start=hour * 3600,
                    login_count=len(rows),
                    failing_logins=len(failing_logins),
                    failing_users=len(users_of(failing_logins)),
                    total_failures=sum(row.failed_attempts for row in rows),
                )

    def rapid_location_changes(self):
        sorted_logins = sorted(
            (row for row in self.login_features() if row.timestamp_unix), key=by_clock
        )
        for rows in group_by(sorted_logins, "user_id").values():
            for previous, row in pairwise(rows):
                gap = row.timestamp_unix - previous.timestamp_unix
                same_device = row.device_hash == previous.device_hash
                if row.geo_hash != previous.geo_hash and gap <= 3600:
                    yield row(
                        previous_seq=previous.seq,
                        previous_geo_hash=previous.geo_hash,
                        gap_seconds=gap,
                        same_device=same_device,
                    )

    def unusual_login_hours(self):
        for rows in group_by(self.login_features(), "user_id").values():
            hours = [row.local_hour for row in rows]
            for i in range(10, len(rows)):
                if outlier := detect_outlier(hours[i], hours[:i]):
                    yield rows[i](login_hour=hours[i], **outlier)

    def blocked_device_retries(self):
        for (user_id, _), rows in group_by(
            self.score_logins(), lambda row: (row.user_id, row.device_hash)
        ).items():
            retry_index = next(
                (i for i, row in enumerate(rows) if row.decision != "BLOCK"), 0
            )
            if user_id is not None and retry_index:
                yield rows[retry_index](
                    blocked_seq=rows[0].seq,
                    retry_seq=rows[retry_index].seq,
                    retry_decision=rows[retry_index].decision,
                    blocks_before=retry_index,
                    gap_seconds=rows[retry_index].timestamp_unix
                    - rows[0].timestamp_unix,
                )

    def challenge_streaks(self):
        for user_id, rows in group_by(self.score_logins(), "user_id").items():
            for is_allowed, run in groupby(rows, lambda row: row.decision == "ALLOW"):
                if (
                    len(run := list(run)) >= 5
                    and not is_allowed
                    and user_id is not None
                ):
                    yield Record(
                        user_id=user_id,
                        first_seq=run[0].seq,
                        last_seq=run[-1].seq,
                        login_count=len(run),
                        blocked=sum(row.decision == "BLOCK" for row in run),
                        device_count=len({row.device_hash for row in run}),
                    )

    def session_risk_summary(self):
        for rows in group_by(self.risk_velocity(), "session_id").values():
            peak_event = max(rows, key=lambda row: row.score)
            first_block_seq = next(
                (row.seq for row in rows if row.decision == "BLOCK"), None
            )
            yield rows[0](
                event_count=len(rows),
                start_time=min(row.timestamp_unix for row in rows),
                end_time=max(row.timestamp_unix for row in rows),
                total_bytes=volume(rows),
                peak_score=peak_event.score,
                worst_decision=peak_event.decision,
                first_block_seq=first_block_seq,
                events_after_block=(
                    0
                    if first_block_seq is None
                    else sum(row.seq > first_block_seq for row in rows)
                ),
            )

    def session_login_context(self):
        logins_by_user = group_by(self.score_logins(), "user_id")
        for first_event, *_ in group_by(self.risk_velocity(), "session_id").values():
            login = next(
                (
                    row
                    for row in reversed(logins_by_user[first_event.user_id])
                    if row.seq < first_event.seq
                ),
                None,
            )
            yield first_event(
                first_seq=first_event.seq,
                login_seq=login and login.seq,
                login_decision=login and login.decision,
                known_device=login and login.known_device,
                gap_seconds=login and first_event.timestamp_unix - login.timestamp_unix,
            )

    def trace_confirmed_attacks(self):
        reviews = sorted(self.table("login_labels"), key=lambda row: row.label_id)
        latest_labels = {
            row.login_seq: row.is_attack for row in reviews if row.is_attack is not None
        }
        labelled_logins = [row for row in self.logins if row.seq in latest_labels]
        sessions_by_login = group_by(self.session_login_context(), "login_seq")
        actions_by_session = group_by(self.risk_velocity(), "session_id")

        def has_attack_majority(login, column):
            return (
                sum(
                    1 if latest_labels[row.seq] else -1
                    for row in labelled_logins
                    if row[column] == login[column]
                )
                > 0
            )

        for login in self.score_logins():
            indicators = {
                "device": has_attack_majority(login, "device_hash"),
                "address": has_attack_majority(login, "ip_hash"),
            }
            indicators = (
                {"confirmed": latest_labels[login.seq]}
                if login.seq in latest_labels
                else indicators
            )
            if login.user_id is not None and any(indicators.values()):
                actions = [
                    action
                    for session in sessions_by_login[login.seq]
                    for action in actions_by_session[session.session_id]
                ]
                unblocked_actions = [
                    action for action in actions if action.decision != "BLOCK"
                ]
                yield login(
                    login_seq=login.seq,
                    evidence=next(filter(indicators.get, indicators)),
                    login_decision=login.decision,
                    session_count=len(sessions_by_login[login.seq]),
                    actions_blocked=len(actions) - len(unblocked_actions),
                    actions_passed=len(unblocked_actions),
                    password_changes=sum(
                        action.event_type == "PASSWORD_CHANGE"
                        for action in unblocked_actions
                    ),
                    bytes_exposed=sum(
                        action.bytes_transferred or 0 for action in unblocked_actions
                    ),
                )

    def shared_session_audit(self):
        for rows in group_by(self.risk_velocity(), "session_id").values():
            if user_changes := [
                row
                for previous, row in pairwise(rows)
                if row.user_id != previous.user_id
            ]:
                yield rows[0](
                    user_count=len(users_of(rows)),
                    event_count=len(rows),
                    first_user_id=rows[0].user_id,
                    handovers=len(user_changes),
                    first_handover_seq=user_changes[0].seq,
                    raised_scores=sum(row.velocity > 0 for row in user_changes),
                )

    def _actions(self, *event_types):
        return group_by(
            (
                row
                for row in self.events
                if row.event_type in event_types and row.user_id is not None
            ),
            "user_id",
        )

    def failed_auth_bursts(self):
        for rows in self._actions("FAILED_AUTH").values():
            for row in rows:
                count = sum(
                    0 <= row.timestamp_unix - other.timestamp_unix <= 59
                    for other in rows
                )
                if count >= 5:
                    yield row(failures_in_minute=count)

    def _after_new_devices(self, window_seconds, *event_types):
        actions_by_user = self._actions(*event_types)
        for login in self.login_features():
            if not login.known_device:
                actions_in_window = (
                    row
                    for row in actions_by_user[login.user_id]
                    if 0 <= row.timestamp_unix - login.timestamp_unix <= window_seconds
                )
                yield login, sorted(actions_in_window, key=by_clock)

    def takeover_sequences(self):
        for login, rows in self._after_new_devices(
            3600, "PASSWORD_CHANGE", "DATA_EXPORT"
        ):
            change_index = next(
                (
                    i
                    for i, row in enumerate(rows)
                    if row.event_type == "PASSWORD_CHANGE"
                ),
                len(rows),
            )
            if exports := [
                row for row in rows[change_index:] if row.event_type == "DATA_EXPORT"
            ]:
                yield login(
                    login_seq=login.seq,
                    change_seq=rows[change_index].seq,
                    export_count=len(exports),
                    export_bytes=volume(exports),
                )

    def stream_takeover_alerts(self):
        for login, rows in self._after_new_devices(
            900, "PASSWORD_CHANGE", "ADMIN_ACTION", "DATA_EXPORT"
        ):
            for row in rows:
                yield row(
                    login_seq=login.seq,
                    event_seq=row.seq,
                    gap_seconds=row.timestamp_unix - login.timestamp_unix,
                )

    def session_bytes_baseline(self):
        for rows in group_by(self.risk_velocity(), "user_id").values():
            session_bytes = [
                volume(session) for session in group_by(rows, "session_id").values()
            ]
            mean, sum_sq_dev = exact_moments(session_bytes)
            yield rows[0](
                session_count=len(session_bytes),
                bytes_per_session_mean=float(mean),
                bytes_per_session_variance=float(sum_sq_dev),
                last_seen_unix=max(row.timestamp_unix for row in rows),
            )

    def session_bytes_outliers(self):
        for rows in group_by(self.risk_velocity(), "user_id").values():
            sessions = list(group_by(rows, "session_id").values())
            session_bytes = list(map(volume, sessions))
            for i in range(5, len(sessions)):
                if (
                    outlier := detect_outlier(session_bytes[i], session_bytes[:i])
                ) and outlier["z_score"] > 0:
                    yield sessions[i][0](total_bytes=session_bytes[i], **outlier)

    def _linking_devices(self):
        device_user_sets = map(users_of, group_by(self.logins, "device_hash").values())
        return [users for users in device_user_sets if 2 <= len(users) <= 20]

    @staticmethod
    def _distances(origin, device_user_sets):
        hops, frontier, depth = {}, {origin}, 0
        while frontier:
            hops |= dict.fromkeys(frontier, depth)
            frontier, depth = (
                set().union(*(users for users in device_user_sets if users & frontier))
                - hops.keys(),
                depth + 1,
            )
        return hops

    def shared_device_rings(self):
        device_user_sets = self._linking_devices()
        for user_id in set().union(*device_user_sets):
            ring = self._distances(user_id, device_user_sets).keys()
            yield Record(
                user_id=user_id,
                ring_id=min(ring),
                ring_size=len(ring),
                ring_devices=sum(users <= ring for users in device_user_sets),
            )

    def blocked_user_reach(self):
        device_user_sets = self._linking_devices()
        nearest = {}
        for origin in users_of(
            row for row in self.score_logins() if row.decision == "BLOCK"
        ):
            for user_id, hops in self._distances(origin, device_user_sets).items():
                nearest[user_id] = min(
                    nearest.get(user_id, (hops, origin)), (hops, origin)
                )
        return [
            Record(user_id=user_id, hops=hops, origin_user_id=origin)
            for user_id, (hops, origin) in nearest.items()
        ]

    def correlate_incidents(self):
        logins_by_seq = {row.seq: row for row in self.logins if row.user_id is not None}
        login_alert_seqs = {
            "blocked": [
                row.seq
                for row in self.score_logins()
                if row.decision == "BLOCK" and row.seq in logins_by_seq
            ],
            "hour": [row.seq for row in self.unusual_login_hours()],
            "location": [row.seq for row in self.rapid_location_changes()],
            "takeover": [row.login_seq for row in self.takeover_sequences()],
        }
        alerts = [
            logins_by_seq[seq](kind=kind)
            for kind, seqs in login_alert_seqs.items()
            for seq in seqs
        ]
        alerts += [row(kind="guessing") for row in self.failed_auth_bursts()]
        for user_id, rows in group_by(sorted(alerts, key=by_clock), "user_id").items():
            incidents = []
            for row in rows:
                if (
                    not incidents
                    or row.timestamp_unix > incidents[-1][-1].timestamp_unix + 3600
                ):
                    incidents.append([])
                incidents[-1].append(row)
            for incident in incidents:
                yield Record(
                    user_id=user_id,
                    start_time=incident[0].timestamp_unix,
                    end_time=incident[-1].timestamp_unix,
                    alert_count=len(incident),
                    kinds=",".join(sorted({row.kind for row in incident})),
                )
