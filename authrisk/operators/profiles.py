"""Building, merging, restoring and querying user behaviour profiles."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from authrisk.functions import bloom
from authrisk.functions.clock import local_hour
from authrisk.functions.moments import Moments, MomentSums
from authrisk.functions.profile_records import decode_profile
from authrisk.functions.unsigned import unsigned_less_than, wrapping_add
from authrisk.operators.conform import RESTORE_VALIDATOR, filter_with_user_id
from authrisk.operators.risk import decay_score_float32, latest_risk, count_ticks_since
from authrisk.operators.timeline import RunningAggregate, Timeline, running_last, total
from authrisk.runtime import empty_table, partition_by, union_all
from authrisk.schemas import BEFORE_LOG, USER_PROFILES
from authrisk.settings import Settings

PROFILE_COLUMNS = USER_PROFILES.names
HOUR_STATS = ("login_count", "login_hour_mean", "login_hour_variance")

_NUMERIC_COLUMNS = [
    name for name in PROFILE_COLUMNS if name not in ("user_id", "bloom_filter")
]
_HOUR_SUMS = ("hour_count", "hour_total", "hour_squares")


def hour_running_aggregates(hour: Column) -> dict[str, RunningAggregate]:
    """Return the running sums that `hour_sums` reads. Rows with a null hour are ignored."""
    return dict(
        zip(
            _HOUR_SUMS,
            (total(when(hour.isNotNull(), 1)), total(hour), total(hour * hour)),
        )
    )


def hour_sums() -> MomentSums:
    """Return the login hour sums from the columns produced by `hour_running_aggregates`."""
    return MomentSums(*map(col, _HOUR_SUMS))


def _sum_hours(hour_sql: str) -> list[Column]:
    agg_exprs = (
        f"count({hour_sql})",
        f"sum({hour_sql})",
        f"sum({hour_sql} * {hour_sql})",
    )
    return [F.expr(f"{expr} AS {name}") for name, expr in zip(_HOUR_SUMS, agg_exprs)]


@cache
def _merge_hour_stats() -> dict[str, Column]:
    return dict(
        zip(HOUR_STATS, Moments(*map(col, HOUR_STATS)).merge(hour_sums().moments()))
    )


def _fill_profile_defaults(df: DataFrame) -> DataFrame:
    """Fill null profile columns with zeros and an empty Bloom filter."""
    defaults = {
        name: F.expr(
            f"coalesce({name}, {USER_PROFILES[name].dataType.simpleString()}(0))"
        )
        for name in _NUMERIC_COLUMNS
    }
    return df.withColumns(
        defaults | {"bloom_filter": coalesce("bloom_filter", lit(bloom.EMPTY_FILTER))}
    )


def login_hour_stats(logins: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute each user's login count, mean hour and squared deviations. Hours do not wrap: 23 and 1 average to 12."""
    hours = filter_with_user_id(logins).select(
        "seq", "user_id", local_hour(col("timestamp_unix"), timezone).alias("hour")
    )
    sums = Timeline.of(hours, "user_id").aggregate(*_sum_hours("hour"))
    return sums.withColumns(dict(zip(HOUR_STATS, hour_sums().moments()))).drop(
        *_HOUR_SUMS
    )


def running_login_stats(
    logins: DataFrame, profiles: DataFrame | None = None, timezone: str = "UTC"
) -> DataFrame:
    """Return the logins that have a user, with running hour statistics after each login, seeded from `profiles`."""
    running_aggs = hour_running_aggregates(local_hour(col("timestamp_unix"), timezone))
    timeline = Timeline.of(filter_with_user_id(logins), "user_id").through(
        **running_aggs
    )
    if profiles is None:
        df = timeline.rows().withColumns(dict.fromkeys(HOUR_STATS, lit(0)))
    else:
        df = (
            timeline.lookup(profiles.select("user_id", *HOUR_STATS))
            .rows()
            .fillna(0, HOUR_STATS)
        )
    return df.withColumns(_merge_hour_stats()).drop(*_HOUR_SUMS)


def _summarise_logins(timeline: Timeline, timezone: str) -> DataFrame:
    """Aggregate each user's login hour sums and the Bloom filter `words` set by their devices and locations."""
    hour = local_hour(col("timestamp_unix"), timezone).alias("hour")
    bit = col("bit")
    bits = posexplode(array(*bloom.login_bits())).alias("nth", "bit")
    # Each login is exploded into one row per bit, so count its hour only on the first row.
    word_aggs = [
        *_sum_hours("if(nth = 0, hour, NULL)"),
        bit_or(bloom.word_mask(bit)).alias("mask"),
    ]

    def aggregate_by_word(df: DataFrame) -> DataFrame:
        exploded = df.select(*timeline.group, hour, bits)
        return exploded.groupBy(
            *timeline.group, bloom.word_index(bit).alias("index")
        ).agg(*word_aggs)

    return timeline.transform(aggregate_by_word).aggregate(
        *(F.expr(f"sum({name}) AS {name}") for name in _HOUR_SUMS),
        F.expr("collect_list(struct(index, mask)) AS words"),
    )


@cache
def _updated_bloom_filter() -> Column:
    return bloom.merge_word_masks(col("bloom_filter"), col("words"))


def build_seen_filter(
    logins: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Build each user's `bloom_filter` of login devices and locations, merged with their `stored_filter`, if any."""
    users = _summarise_logins(
        Timeline.of(filter_with_user_id(logins), "user_id"), "UTC"
    )
    if profiles is None:
        users = users.withColumn("bloom_filter", F.expr("binary(NULL)"))
    else:
        users = users.join(profiles, "user_id", "full")
    return users.select(
        "user_id",
        _updated_bloom_filter().alias("bloom_filter"),
        col("bloom_filter").alias("stored_filter"),
    )


def _upsert_profiles(
    profiles: DataFrame, summaries: DataFrame, risks: DataFrame | None
) -> DataFrame:
    """Upsert login summaries and latest risks into profiles, in one shuffle of at most three rows per user."""
    sources = [
        profiles.selectExpr("*", "true AS stored"),
        summaries.selectExpr("*", "float(NULL) AS new_risk"),
    ]
    if risks is not None:
        sources.append(
            risks.selectExpr("user_id", "current_risk_score AS new_risk", "last_seq")
        )
    entries = union_all(sources)
    # Each column is non-null in at most one row per user, so max() selects that value.
    merge_aggs = (
        F.expr(f"max({name}) AS {name}")
        for name in entries.columns
        if name != "user_id"
    )
    return apply_login_summaries(
        partition_by(entries, "user_id").groupBy("user_id").agg(*merge_aggs)
    )


def apply_login_summaries(df: DataFrame) -> DataFrame:
    """Merge each row's `hour_sums` and Bloom filter `words` into its profile, using defaults if the profile is null."""
    return _fill_profile_defaults(df).withColumns(
        {**_merge_hour_stats(), "bloom_filter": _updated_bloom_filter()}
    )


def build_profiles(
    logins: DataFrame,
    scored_events: DataFrame | None = None,
    profiles: DataFrame | None = None,
    timezone: str = "UTC",
) -> DataFrame:
    """Upsert new activity into the profile table, adding a `merge_action` of inserted, updated or kept.

    Logins update the hour statistics and the Bloom filter. Only session actions set the current risk. Processing a log
    in consecutive batches gives the same profiles as processing it all at once.
    """
    if profiles is None:
        profiles = empty_table(logins.sparkSession, USER_PROFILES)
    summaries = _summarise_logins(
        Timeline.of(filter_with_user_id(logins), "user_id"), timezone
    )
    merged = _upsert_profiles(
        profiles,
        summaries,
        None if scored_events is None else latest_risk(scored_events),
    )
    is_inactive = F.expr("hour_count IS NULL AND new_risk IS NULL")
    merge_action = (
        when(isnull("stored"), "inserted")
        .when(is_inactive, "kept")
        .otherwise("updated")
    )
    merged = merged.withColumn(
        "current_risk_score", coalesce("new_risk", "current_risk_score")
    )
    return merged.select(*PROFILE_COLUMNS, merge_action.alias("merge_action"))


def replay_profiles(
    logins: DataFrame,
    scored_events: DataFrame,
    profiles: DataFrame,
    restores: DataFrame,
    ticks: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the profile table after replaying interleaved logins, actions, restores and decay ticks.

    A restore overwrites all earlier state, so each user starts from their latest restore and only later events apply.
    """
    merged = _upsert_profiles(
        restore_profiles(profiles, restores),
        _summarise_logins(
            filter_since_last_restore(logins, restores), settings.timezone
        ),
        latest_risk(scored_events),
    )
    risk = F.expr(
        "if(last_seq IS NULL OR last_seq <= restore_seq, current_risk_score, new_risk)"
    )
    with_ticks = count_ticks_since(merged, ticks, greatest("last_seq", "restore_seq"))
    with_ticks = with_ticks.withColumn(
        "current_risk_score",
        decay_score_float32(risk, settings.decay_rate, col("ticks")),
    )
    return with_ticks.select(*PROFILE_COLUMNS)


def filter_since_last_restore(logins: DataFrame, restores: DataFrame) -> Timeline:
    """Keep the logins that have a user and arrived after that user's latest restore, if any."""
    last_restores = restores.groupBy("user_id").agg(F.max("seq").alias("restore_seq"))
    timeline = Timeline.of(filter_with_user_id(logins), "user_id").lookup(last_restores)
    return timeline.where("restore_seq IS NULL OR seq > restore_seq")


def decode_restores(requests: DataFrame) -> DataFrame:
    """Return the `seq` and decoded profile of each restore request that contains a complete record."""
    profile = decode_profile(col("profile_bytes")).alias("profile")
    return (
        RESTORE_VALIDATOR.accepted(requests)
        .select("seq", profile)
        .select("seq", "profile.*")
    )


def get_latest_restores(restores: DataFrame) -> DataFrame:
    """Return each user's latest restored profile, with its `restore_seq`."""
    profile_struct = struct(*(name for name in PROFILE_COLUMNS if name != "user_id"))
    latest = restores.groupBy("user_id").agg(
        max_by(profile_struct, "seq").alias("saved"), F.max("seq").alias("restore_seq")
    )
    return latest.select("user_id", "saved.*", "restore_seq")


def restore_profiles(profiles: DataFrame, restores: DataFrame) -> DataFrame:
    """Apply `restores` to `profiles`, replacing entire profiles. `restore_seq` is null for users with no restore."""
    restored = get_latest_restores(restores)
    return union_all([restored, profiles.join(restored, "user_id", "left_anti")])


def audit_restores(
    requests: DataFrame, profiles: DataFrame, logins: DataFrame
) -> DataFrame:
    """Report whether each restore request was `applied`, and the user's login count just before and after it."""
    restores = decode_restores(requests).selectExpr(
        "user_id", "seq", "true AS is_saved", "login_count"
    )
    user_logins = filter_with_user_id(logins).selectExpr(
        "user_id", "seq", "false AS is_saved"
    )
    stored_counts = profiles.select(
        "user_id",
        lit(BEFORE_LOG).alias("seq"),
        lit(True).alias("is_saved"),
        "login_count",
    )
    logins_since_snapshot = col("logins") - zeroifnull("logins_then")
    applied = (
        Timeline.of(
            union_all([restores, user_logins, stored_counts]),
            "user_id",
            order=("seq", "is_saved"),
        )
        .through(logins=total(F.expr("int(NOT is_saved)")))
        .before(
            count_then=running_last("login_count"),
            logins_then=running_last(F.expr("if(is_saved, logins, NULL)")),
        )
        .rows()
        .where(col("is_saved") & (col("seq") > BEFORE_LOG))
        .withColumn(
            "count_before",
            wrapping_add(zeroifnull("count_then"), logins_since_snapshot),
        )
        .selectExpr(
            "seq",
            "true AS applied",
            "user_id",
            "count_before",
            "login_count AS count_after",
        )
        .withColumn(
            "rolled_back", unsigned_less_than(col("count_after"), col("count_before"))
        )
    )
    return union_all(
        [
            applied,
            RESTORE_VALIDATOR.rejected(requests).selectExpr("seq", "false AS applied"),
        ]
    )


def export_profiles(profiles: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Return the profiles of `users` (all users if None), with `is_stored`. Unknown users get a default profile."""
    if users is not None:
        profiles = (
            filter_with_user_id(users)
            .select("user_id")
            .distinct()
            .join(profiles, "user_id", "left")
        )
    return _fill_profile_defaults(
        profiles.withColumn("is_stored", isnotnull("login_count"))
    )


def attach_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each login or action to its user's stored profile, using defaults if missing, and add `has_profile`."""
    joined = Timeline.of(events, "user_id").lookup(profiles).rows()
    return _fill_profile_defaults(
        joined.withColumn("has_profile", isnotnull("login_count"))
    )


def add_known_flags(logins: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `has_profile`, `known_device` and `known_location` from the stored Bloom filters, without updating them."""
    bloom_filter = col("bloom_filter")
    return attach_profiles(logins, profiles).select(
        *logins.columns,
        "has_profile",
        bloom.might_contain(bloom_filter, col("device_hash")).alias("known_device"),
        bloom.might_contain(bloom_filter, col("geo_hash")).alias("known_location"),
    )
