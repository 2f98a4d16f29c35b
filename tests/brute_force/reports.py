"""Brute-force reference implementation of the reports, evaluating every threshold, tick and pair."""

import math
from collections import Counter
from datetime import timedelta
from itertools import groupby, product

import numpy as np
import pyarrow.parquet as pq
from numpy import float32 as f32

from tests.brute_force import basics
from tests.brute_force.basics import (
    Record,
    decode_bloom_filter,
    group_by,
    mean,
    users_of,
)
from tests.brute_force.engine import Engine
from tests.brute_force.threats import by_clock


def outcome_counts(decisions):
    counts = Counter(decisions)
    return {
        "allowed": counts["ALLOW"],
        "challenged": counts["MFA_REQUIRED"],
        "blocked": counts["BLOCK"],
    }


class Reports(Engine):
    def decisions(self):
        return self.score_logins() + self.score_session_events()

    def daily_decision_report(self):
        groups = group_by(
            self.decisions(),
            lambda row: (row.event_day, row.source, row.decision, row.risk_level),
        )
        for rows in groups.values():
            scores = [row.score for row in rows]
            totals = {
                "row_count": len(rows),
                "user_count": len(users_of(rows)),
                "last_seq": rows[-1].seq,
            }
            yield rows[0](mean_score=mean(scores), max_score=max(scores), **totals)

    def stream_decision_counts(self):
        for hour, rows in group_by(
            self.score_session_events(), lambda row: row.timestamp_unix // 3600
        ).items():
            yield Record(
                outcome_counts(row.decision for row in rows),
                hour_start=hour * 3600,
                failed_closed=sum(
                    None in (row.session_id, row.user_id) for row in rows
                ),
                mean_score=mean(row.score for row in rows),
                score_total=math.fsum(row.score for row in rows),
            )

    def explain_login_decisions(self):
        for row, rules_only_row in zip(
            self.score_logins(), self.score_logins_without_model()
        ):
            terms = {
                name: term
                for name, term in zip(
                    ["time", "attempts", "device", "location"], row.terms
                )
                if term > 0
            }
            if row.decision != "ALLOW":
                main_reason = max(terms, key=terms.get, default="model")
                yield row(
                    reasons=",".join(terms),
                    main_reason=main_reason,
                    model_tipped=row.decision != rules_only_row.decision,
                )

    def event_time_replay(self):
        logins = self.decide(self.play(self.logins, order=by_clock)[0], lambda _: None)
        replayed = {
            (row.source, row.seq): row
            for row in logins + self.score_actions(self.events, order=by_clock)
        }
        for row in self.score_logins_without_model() + self.score_session_events():
            replayed_row = replayed[row.source, row.seq]
            yield row(
                arrival_score=row.score,
                arrival_decision=row.decision,
                replay_score=replayed_row.score,
                replay_decision=replayed_row.decision,
            )

    def threshold_sweep(self):
        decisions_by_source = group_by(self.decisions(), "source")
        for source, percent in product(["login", "session"], range(101)):
            threshold = f32(percent / 100)
            stopped = [
                row for row in decisions_by_source[source] if row.score >= threshold
            ]
            yield Record(
                source=source,
                threshold_percent=percent,
                rows_stopped=len(stopped),
                users_stopped=len(users_of(stopped)),
            )

    def policy_replay(self):
        for config in self.table("engine_configs"):
            mfa_threshold, block_threshold = (
                config.score_threshold_mfa,
                config.score_threshold_block,
            )
            model_loaded = config.model_id in self.forests
            if (
                None not in (mfa_threshold, block_threshold)
                and 0 <= mfa_threshold <= block_threshold <= 1
            ):
                logins = self.under_model(config.model_id if model_loaded else None)
                for source, rows in {
                    "login": logins,
                    "session": self.score_session_events(),
                }.items():
                    counts = outcome_counts(
                        basics.outcome(row.score, mfa_threshold, block_threshold)[
                            "decision"
                        ]
                        for row in rows
                    )
                    yield config(source=source, model_loaded=model_loaded, **counts)

    def shadow_model_comparison(self):
        for model_id in self.forests:
            comparisons = (
                row(live_decision=live.decision)
                for row, live in zip(self.under_model(model_id), self.score_logins())
            )
            for rows in group_by(
                comparisons, lambda row: (row.live_decision, row.decision)
            ).values():
                yield rows[0](
                    shadow_decision=rows[0].decision,
                    login_count=len(rows),
                    user_count=len(users_of(rows)),
                    mean_shadow_score=mean(row.score for row in rows),
                )

    def clock_decay_by_config(self):
        for config, row in product(self.table("engine_configs"), self.latest_risk()):
            rate = config.decay_rate
            interval = config.tick_interval_sec
            if None not in (rate, interval) and 0 <= rate <= 1 and interval > 0:
                ticks = max(0, 1743379200 // interval - row.last_event_time // interval)
                score = float(row.score) * float(f32(1) - f32(rate)) ** ticks
                yield row(
                    config_id=config.config_id,
                    ticks=ticks,
                    decayed_score=score if score >= 1e-30 else 0.0,
                )

    def rate_limit_sizing(self):
        for capacity, refill_seconds in product([3, 10, 30], [1, 2, 8]):
            requests = basics.simulate_token_buckets(
                self.events, "user_id", capacity, 1 / refill_seconds
            )
            denied = [row for row in requests if not row.allowed]
            user_runs = (
                groupby(rows, lambda row: row.allowed)
                for rows in group_by(requests, "user_id").values()
            )
            yield Record(
                capacity=capacity,
                refill_seconds=refill_seconds,
                requests=len(requests),
                throttled=len(denied),
                users_throttled=len(users_of(denied)),
                longest_denial_run=max(
                    (
                        len(list(run))
                        for runs in user_runs
                        for allowed, run in runs
                        if not allowed
                    ),
                    default=0,
                ),
            )

    def risk_levels_by_tick(self):
        risk_by_user = {}
        for row in sorted(
            self.table("decay_ticks") + self.risk_velocity(), key=lambda row: row.seq
        ):
            if "score" in row:
                risk_by_user[row.user_id] = float(row.score)
                continue
            risk_by_user = {
                user_id: risk * 0.9 for user_id, risk in risk_by_user.items()
            }
            level_counts = Counter(
                (risk >= 0.3) + (risk >= 0.6) for risk in risk_by_user.values()
            )
            yield Record(
                tick_seq=row.seq,
                low_users=level_counts[0],
                medium_users=level_counts[1],
                high_users=level_counts[2],
                mean_risk=mean(risk_by_user.values()),
            )

    def top_risky_users(self):
        block_counts = Counter(
            (row.source, row.user_id)
            for row in self.decisions()
            if row.decision == "BLOCK"
        )
        ranked = sorted(
            self.decay_risk(), key=lambda row: (-row.decayed_score, row.user_id)
        )
        for rank, row in enumerate(ranked[:100], 1):
            yield row(
                risk_rank=rank,
                blocked_logins=block_counts["login", row.user_id],
                blocked_events=block_counts["session", row.user_id],
            )

    def log_quality_report(self):
        restore_statuses = {row.seq: "accepted" for row in self.restores}
        restores = [
            row(
                status=(
                    "missing_field"
                    if row.profile_bytes is None
                    else restore_statuses.get(row.seq, "too_short")
                )
            )
            for row in self.table("profile_restores")
        ]
        logs = {
            "logins": self.ingest_logins(),
            "session_events": self.ingest_session_events(),
            "profile_restores": restores,
        }
        for log, validated_rows in logs.items():
            delivery_counts = Counter(
                pq.read_table(f"{self.folder}/{log}.parquet")["seq"].to_pylist()
            )
            for status, rows in group_by(validated_rows, "status").items():
                yield Record(
                    log=log,
                    status=status,
                    row_count=len(rows),
                    redeliveries=sum(delivery_counts[row.seq] - 1 for row in rows),
                )

    def explain_model_scores(self):
        scored = self.forest_score()
        medians = (
            np.median([row.point for row in scored], axis=0).astype(f32)
            if scored
            else []
        )
        for row in filter(lambda row: row.ml_score >= f32(0.6), scored):
            ablated_vectors = (
                [*row.point[:i], float(median), *row.point[i + 1 :]]
                for i, median in enumerate(medians)
            )
            scores = (
                basics.anomaly_score(self.forests[row.model_id], vector)
                for vector in ablated_vectors
            )
            ablated_score, main_feature = min(zip(scores, basics.FEATURES))
            yield row(main_feature=main_feature, score_without=ablated_score)

    def state_capacity_sizing(
        self, slot_counts=tuple(4**power for power in range(4, 13))
    ):
        requests = sorted(
            self.login_features() + self.risk_velocity(), key=lambda row: row.seq
        )
        for slots in slot_counts:
            allocated, refused, failure_counts = (
                {"user_id": set(), "session_id": set()},
                {},
                Counter(),
            )
            for row in requests:
                state_keys = [(key, row[key]) for key in allocated if key in row]
                for key, value in state_keys:
                    if len(allocated[key]) < slots:
                        allocated[key].add(value)
                    elif value not in allocated[key]:
                        refused.setdefault((key, value), row.seq)
                if any(state_key in refused for state_key in state_keys):
                    failure_counts[row.get("decision", "login")] += 1
            yield Record(
                slots=slots,
                users_refused=sum(key == "user_id" for key, _ in refused),
                sessions_refused=sum(key == "session_id" for key, _ in refused),
                logins_unprofiled=failure_counts.pop("login", 0),
                events_failed_closed=failure_counts.total(),
                needless_blocks=failure_counts.total() - failure_counts["BLOCK"],
                first_refusal_seq=min(refused.values(), default=None),
            )

    def late_arrival_report(self):
        for source, log, key in [
            ("login", self.login_features(), "user_id"),
            ("session", self.risk_velocity(), "session_id"),
        ]:
            max_event_times, lags = {}, []
            for row in filter(lambda row: row.timestamp_unix, log):
                max_event_times[row[key]] = max(
                    max_event_times.get(row[key], 0), row.timestamp_unix
                )
                lags.append(row(lag=max_event_times[row[key]] - row.timestamp_unix))
            for day, rows in group_by(lags, "event_day").items():
                late_lags = [row.lag for row in rows if row.lag]
                yield Record(
                    source=source,
                    event_day=day,
                    row_count=len(rows),
                    late_rows=len(late_lags),
                    max_lag_seconds=max(late_lags, default=0),
                )

    def approx_heavy_sources(self):
        counts = Counter(
            (kind, row[f"{kind}_hash"])
            for row in self.logins
            for kind in ("ip", "device")
        )
        heavy_hitters = (
            item for item in counts.items() if 500 * item[1] >= len(self.logins)
        )
        return [
            Record(kind=kind, source_hash=value, estimated_logins=count)
            for (kind, value), count in heavy_hitters
        ]

    def filter_false_positives(self):
        for user_id, rows in group_by(self.login_features(), "user_id").items():
            known_device_flags = [
                first.known_device
                for first, *_ in group_by(rows, "device_hash").values()
            ]
            known_location_flags = [
                first.known_location
                for first, *_ in group_by(rows, "geo_hash").values()
            ]
            yield Record(
                user_id=user_id,
                device_count=len(known_device_flags),
                missed_devices=sum(known_device_flags),
                location_count=len(known_location_flags),
                missed_locations=sum(known_location_flags),
            )

    def filter_saturation(self):
        stored = self.keyed("user_profiles", "user_id")
        for row in self.play(self.logins, stored=stored.values())[1]:
            bits = decode_bloom_filter(row.bloom_filter)
            stored_bits = (
                decode_bloom_filter(stored[row.user_id].bloom_filter)
                if row.user_id in stored
                else set()
            )
            # Fix the hash's second bit position at one representative set bit, then scale by the number of set bits.
            matching_hashes = sum(
                basics.bloom_bit_positions(min(bits) * 2048 + low_bits) <= bits
                for low_bits in bits
            ) * len(bits)
            yield row(
                bits_set=len(bits),
                bits_added=len(bits - stored_bits),
                estimated_entries=(
                    None
                    if len(bits) == 2048
                    else -2048 / 3 * math.log(1 - len(bits) / 2048)
                ),
                accept_rate=matching_hashes / 2**22,
            )

    def feature_drift(self):
        logins_by_week = group_by(
            self.login_features(),
            lambda row: row.event_day - timedelta(row.event_day.weekday()),
        )
        histograms = {
            week: Counter(
                (i, min(9, int(10 * value)))
                for row in rows
                for i, value in enumerate(basics.exact_features(row))
            )
            for week, rows in logins_by_week.items()
        }
        for week, feature in product(histograms, range(6)):
            if (previous_week := week - timedelta(7)) in histograms:
                current_dist, previous_dist = (
                    [
                        (histograms[w][feature, b] + 1) / (len(logins_by_week[w]) + 10)
                        for b in range(10)
                    ]
                    for w in (week, previous_week)
                )
                psi = sum(
                    (p - q) * math.log(p / q)
                    for p, q in zip(current_dist, previous_dist)
                )
                yield Record(
                    week_start=week,
                    feature_index=feature,
                    login_count=len(logins_by_week[week]),
                    drift=psi,
                )

    def forest_leaf_coverage(self):
        for tree_id, tree in enumerate(self.forests.get(self.current_model, [])):
            depths, frontier, depth = {}, {0}, 0
            while frontier:
                depths |= dict.fromkeys(frontier, depth)
                frontier, depth = {
                    child for node_pos in frontier for child in tree[node_pos][:2]
                } - {None, *depths}, depth + 1
            logins_by_leaf = group_by(
                self.login_features(), lambda row: basics.find_leaf(tree, row.point)
            )
            for node_pos, (left, *_, path_length) in enumerate(tree):
                if left is None:
                    leaf = Record(
                        model_id=self.current_model,
                        tree_id=tree_id,
                        node_pos=node_pos,
                        path_length=path_length,
                    )
                    yield leaf(
                        depth=depths.get(node_pos),
                        login_count=len(logins_by_leaf[node_pos]),
                        user_count=len(users_of(logins_by_leaf[node_pos])),
                    )

    def labelled(self):
        reviews = sorted(self.table("login_labels"), key=lambda row: row.label_id)
        latest_labels = {
            row.login_seq: row.is_attack for row in reviews if row.is_attack is not None
        }
        return [
            row(is_attack=latest_labels.get(row.seq)) for row in self.score_logins()
        ]

    def detection_quality(self):
        logins_by_label = group_by(self.labelled(), "is_attack")
        for scorer in ("rule_score", "ml_score", "score"):
            concordances = (
                (np.sign(attack[scorer] - genuine[scorer]) + 1) / 2
                for attack, genuine in product(
                    logins_by_label[True], logins_by_label[False]
                )
            )
            yield Record(
                scorer=scorer,
                attacks=len(logins_by_label[True]),
                genuine=len(logins_by_label[False]),
                auc=mean(concordances),
            )

    def calibrate_thresholds(self):
        logins_by_label = group_by(self.labelled(), "is_attack")

        def count_stopped(is_attack, permille):
            return sum(
                row.score >= f32(permille / 1000) for row in logins_by_label[is_attack]
            )

        for fpr_budget in (1, 5, 10, 25) if logins_by_label[False] else ():
            permille = next(
                k
                for k in range(1002)
                if 100 * count_stopped(False, k)
                <= fpr_budget * len(logins_by_label[False])
            )
            yield Record(
                budget_percent=fpr_budget,
                threshold_permille=permille,
                genuine_stopped=count_stopped(False, permille),
                attacks_stopped=count_stopped(True, permille),
                recall=(
                    count_stopped(True, permille) / len(logins_by_label[True])
                    if logins_by_label[True]
                    else None
                ),
            )

    def best_attack_probabilities(self, train_before):
        """Score logins from `train_before` on with the exact L2 logistic regression optimum (Newton's method)."""
        rows = self.labelled()
        features = np.array(
            [
                [1, *(row[name] for name in basics.FACTOR_WEIGHTS), row.ml_score]
                for row in rows
            ],
            float,
        )
        train_mask = [
            row.timestamp_unix < train_before and row.is_attack is not None
            for row in rows
        ]
        x = features[train_mask]
        y = np.array([bool(row.is_attack) for row in rows])[train_mask]
        weights = np.zeros(6)
        penalty = np.diag([0] + [0.01] * 5)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            weights -= np.linalg.solve(
                (x.T * p * (1 - p)) @ x / len(y) + penalty,
                x.T @ (p - y) / len(y) + penalty @ weights,
            )
        probabilities = 1 / (1 + np.exp(-features @ weights))
        return [
            row(attack_probability=p)
            for row, p in zip(rows, probabilities)
            if row.timestamp_unix >= train_before
        ]
