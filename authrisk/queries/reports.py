"""Reports on decisions, candidate settings and traffic health."""

from pyspark.sql import DataFrame, SparkSession

from authrisk.analytics import capacity, decisions, policies, traffic, user_risk
from authrisk.operators import risk
from authrisk.operators.conform import LOG_VALIDATORS
from authrisk.operators.logins import score_logins
from authrisk.operators.sessions import score_session_events
from authrisk.plans import reports
from authrisk.queries.trial import run_job
from authrisk.runtime import truncate_lineage
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs


def daily_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of decisions and risk levels for logins and session actions."""
    return run_job(reports.daily_decision_report, Inputs(spark, data_dir)).read(
        "daily_decisions"
    )


def explain_login_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each challenged or blocked login, including whether the model score changed the decision."""
    inputs = Inputs(spark, data_dir)
    return decisions.explain_login_decisions(
        score_logins(inputs.logins, model=inputs.schedule)
    )


def event_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores in arrival order and event-time order to show the effect of late-arriving rows."""
    inputs = Inputs(spark, data_dir)
    return decisions.replay_by_event_time(inputs.logins, inputs.events)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of login and session scores."""
    return decisions.compute_score_quantiles(
        reports.build_full_decision_log(Inputs(spark, data_dir))
    )


def policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each candidate configuration would allow, challenge and block."""
    return run_job(reports.policy_replay, Inputs(spark, data_dir)).read(
        "policy_outcomes"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logins, actions and users that each threshold would stop."""
    return policies.threshold_sweep(
        reports.build_full_decision_log(Inputs(spark, data_dir))
    )


def clock_decay_by_config(
    spark: SparkSession, data_dir: str, moment: int = 1743379200
) -> DataFrame:
    """Compute each user's risk at `moment` (default: 31 March 2025) per candidate decay rate and tick interval."""
    inputs = Inputs(spark, data_dir)
    latest_risk = risk.latest_risk(score_session_events(inputs.events))
    return policies.clock_decay_by_config(
        latest_risk, inputs.read("engine_configs"), moment
    )


def rate_limit_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate throttling under nine per-user token bucket configurations."""
    events = Inputs(spark, data_dir).events
    return policies.simulate_rate_limits(
        events, "user_id", capacities=(3, 10, 30), refill_seconds=(1, 2, 8)
    )


def risk_levels_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users at each risk level after every decay tick."""
    inputs = Inputs(spark, data_dir)
    scored = score_session_events(inputs.events)
    return user_risk.risk_levels_by_tick(
        scored, inputs.read("decay_ticks"), Settings().decay_rate
    )


def top_risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by decayed risk, with their blocked logins and actions."""
    inputs = Inputs(spark, data_dir)
    totals = truncate_lineage(
        user_risk.aggregate_user_actions(score_session_events(inputs.events))
    )
    risks = risk.merge_latest_risk(
        risk.get_stored_risk(inputs.read("user_profiles")),
        totals.where("last_seq IS NOT NULL"),
    )
    decayed = risk.decay_risk(risks, inputs.read("decay_ticks"), Settings().decay_rate)
    return user_risk.get_top_risky_users(
        decayed, totals, inputs.logins, inputs.schedule
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's accepted rows, rejected rows by reason, and duplicate deliveries."""
    inputs = Inputs(spark, data_dir)
    return traffic.build_log_quality_report(
        {log: inputs.read(log) for log in LOG_VALIDATORS}
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and lateness of out-of-order rows, which distort novelty, velocity and rate limits."""
    inputs = Inputs(spark, data_dir)
    return traffic.build_late_arrival_report(inputs.logins, inputs.events)


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, devices and IPs per day and trailing week, for state sizing and flood detection."""
    return traffic.estimate_distinct_activity(Inputs(spark, data_dir).logins)


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs and devices that account for at least 1 in 500 logins, as candidates for dedicated rate limits."""
    return traffic.find_heavy_hitters(Inputs(spark, data_dir).logins)


def filter_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's new devices and locations that the fixed-size Bloom filter wrongly reported as seen."""
    return traffic.count_bloom_false_positives(Inputs(spark, data_dir).logins)


def filter_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's Bloom filter saturation and its false positive probability for an unseen device."""
    inputs = Inputs(spark, data_dir)
    return traffic.compute_bloom_saturation(inputs.logins, inputs.read("user_profiles"))


def state_capacity_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate rejections and their cost for an online scorer with 256 to 16 million state slots."""
    inputs = Inputs(spark, data_dir)
    slot_counts = [4**power for power in range(4, 13)]
    return capacity.state_capacity_sizing(
        inputs.logins, score_session_events(inputs.events), slot_counts
    )
