"""Point-in-time profile queries and profile rebuilds that exclude selected logins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from authrisk.functions import bloom
from authrisk.functions.clock import local_hour
from authrisk.operators.conform import filter_with_session_and_user, filter_with_user_id
from authrisk.operators.milestones import AsOfLookup
from authrisk.operators.profiles import (
    PROFILE_COLUMNS,
    apply_login_summaries,
    export_profiles,
    hour_running_aggregates,
    replay_profiles,
    build_seen_filter,
    filter_since_last_restore,
)
from authrisk.operators.risk import decay_score_float32
from authrisk.operators.skew import bloom_prefilter
from authrisk.operators.timeline import (
    Timeline,
    running_bit_or,
    running_max,
    running_last,
)
from authrisk.runtime import union_all, materialize_to_parquet
from authrisk.schemas import AFTER_LOG, BEFORE_LOG
from authrisk.settings import Settings

# Tie-break order for a user's entries with equal `seq`: a request excludes the others, and a restore overwrites them.
_REQUEST, _LOGIN, _ACTION, _SAVED = range(4)


@dataclass(frozen=True)
class ProfileHistory:
    """The inputs that `replay_profiles` needs to reconstruct profiles."""

    logins: DataFrame
    scored_events: DataFrame
    profiles: DataFrame
    restores: DataFrame
    ticks: DataFrame
    settings: Settings = Settings()

    def as_of(self, requests: DataFrame) -> DataFrame:
        """For each distinct `user_id` and `request_seq`, return the profile after all rows with a lower `seq`.

        A null `request_seq` means the end of the logs. If the user had no profile yet, `has_profile` is false and
        defaults are returned. Requests are unioned into the user timelines, so any number of them takes a single scan.
        """
        valid_requests = filter_with_user_id(requests).select("user_id", "request_seq")
        logins, events, profiles, restores = self._of(valid_requests)
        snapshots = union_all([restores, profiles.withColumn("seq", lit(BEFORE_LOG))])
        entries_by_kind = {
            _REQUEST: valid_requests.withColumn(
                "seq", coalesce("request_seq", lit(AFTER_LOG))
            ),
            _LOGIN: logins.select(
                "user_id", "seq", "timestamp_unix", "device_hash", "geo_hash"
            ),
            _ACTION: filter_with_session_and_user(events).select(
                "user_id", "seq", "score"
            ),
            _SAVED: snapshots.select(
                "user_id", "seq", struct(*PROFILE_COLUMNS[1:]).alias("saved")
            ),
        }
        entries = union_all(
            df.withColumn("kind", lit(kind)) for kind, df in entries_by_kind.items()
        )

        mask_aggs = {
            f"word_{index}": running_bit_or(mask)
            for index, mask in enumerate(bloom.login_word_masks())
        }
        words_sql = ", ".join(
            f"named_struct('index', {index}, 'mask', coalesce({name}, 0))"
            for index, name in enumerate(mask_aggs)
        )
        states = (
            Timeline.of(entries, "user_id", order=("seq", "kind"))
            .restart_at(col("kind") == _SAVED)
            .with_columns(**bloom.login_bit_columns())
            .through(
                saved=running_last("saved"),
                score=running_last("score"),
                risk_seq=running_last(when(col("kind") >= _ACTION, col("seq"))),
                has_profile=running_max(col("kind") != _REQUEST),
                **hour_running_aggregates(
                    local_hour(col("timestamp_unix"), self.settings.timezone)
                ),
                **mask_aggs,
            )
            .where(col("kind") == _REQUEST)
            .rows()
            .selectExpr(
                "*",
                "saved.*",
                f"array({words_sql}) AS words",
                "xxhash64(user_id, seq) AS request",
            )
            .drop("saved", *mask_aggs, *bloom.login_bit_columns())
        )
        tick_lookup = AsOfLookup(self.ticks.select("seq"))
        states = tick_lookup.count_before(
            materialize_to_parquet(states), "ticks", col("seq"), "request"
        )
        states = tick_lookup.count_before(
            states, "old_ticks", coalesce(col("risk_seq") + 1, "seq"), "request"
        )
        risk = decay_score_float32(
            coalesce("score", "current_risk_score"),
            self.settings.decay_rate,
            expr("ticks - old_ticks"),
        )
        profiles = apply_login_summaries(states).withColumn("current_risk_score", risk)
        return profiles.select("request_seq", "has_profile", *PROFILE_COLUMNS)

    def without(self, attacks: DataFrame) -> DataFrame:
        """Rebuild each affected user's current profile, excluding the logins in `attacks`.

        Bloom filters do not support deletion, so the affected histories are replayed. Attacks superseded by a restore
        are ignored. Also returns `attacks_removed`, the filter's `bits_cleared`, the number of `attack_devices`, and
        how many of those are `devices_still_known` because of bits set by other logins or the initial profile.
        """
        attacks = materialize_to_parquet(
            filter_since_last_restore(attacks, self.restores).rows()
        )
        logins, events, profiles, restores = self._of(attacks)
        legitimate_logins = logins.join(attacks.select("seq"), "seq", "left_anti")
        replayed = replay_profiles(
            legitimate_logins, events, profiles, restores, self.ticks, self.settings
        )
        repaired = materialize_to_parquet(
            export_profiles(replayed, attacks).select(*PROFILE_COLUMNS)
        )

        bloom_filters = repaired.select("user_id", "bloom_filter")
        bits_cleared = (
            bitmap_count("bloom_filter") - bitmap_count("stored_filter")
        ).cast("int")
        still_known = bloom.might_contain(col("bloom_filter"), col("device_hash"))
        devices = Timeline.of(
            attacks.groupBy("user_id", "device_hash").count(),
            "user_id",
            order=("device_hash",),
        )
        attack_counts = devices.lookup(bloom_filters).aggregate(
            F.sum("count").alias("attacks_removed"),
            count("*").alias("attack_devices"),
            count_if(still_known).alias("devices_still_known"),
        )
        bit_counts = build_seen_filter(attacks, bloom_filters).select(
            "user_id", bits_cleared.alias("bits_cleared")
        )
        return repaired.join(attack_counts, "user_id").join(bit_counts, "user_id")

    def _of(self, users: DataFrame) -> list[DataFrame]:
        """Prefilter logins, actions, stored profiles and restores to `users`, allowing Bloom filter false positives."""
        logs = (self.logins, self.scored_events, self.profiles, self.restores)
        return [
            bloom_prefilter(filter_with_user_id(log), users, "user_id") for log in logs
        ]
