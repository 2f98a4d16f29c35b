"""Login and session risk analytics on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from itertools import cycle

from pyspark.sql import SparkSession

from authrisk.operators.configs import settings_from_config
from authrisk.plans import (
    engine,
    guards,
    ingest,
    models,
    profiles,
    reports,
    scoring,
    upkeep,
)
from authrisk.queries.index import discover_queries
from authrisk.settings import Bucket, Settings, Thresholds
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming import (
    alerts,
    logins,
    merging,
    retraining,
    service,
    sessions,
    signed,
)
from authrisk.streaming.runner import backfill, drain, running

JOBS = {
    job.__name__: job
    for job in (
        ingest.ingest_logins,
        ingest.ingest_session_events,
        guards.verify_signatures,
        guards.ingest_signed_logins,
        guards.rate_limit,
        guards.resume_rate_limit,
        guards.guarded_login_scoring,
        scoring.score_logins,
        scoring.score_logins_without_model,
        scoring.score_session_events,
        scoring.resume_login_scoring,
        scoring.resume_session_scoring,
        scoring.update_session_states,
        scoring.resume_recent_events,
        engine.replay_engine_decisions,
        engine.replay_engine_profiles,
        profiles.build_profiles,
        profiles.update_profiles,
        profiles.export_profiles,
        profiles.export_profiles_as_of,
        profiles.repair_poisoned_profiles,
        profiles.restore_profiles,
        profiles.decay_risk,
        profiles.user_risk_history,
        models.export_models,
        models.validate_forests,
        models.import_forests,
        models.model_as_of,
        models.train_isolation_forest,
        models.retrain_and_rescore,
        models.fit_score_weights,
        reports.daily_decision_report,
        reports.policy_replay,
        reports.correlate_incidents,
        reports.trace_confirmed_attacks,
        upkeep.rescore_out_of_order,
        upkeep.retire_idle_state,
    )
}

STREAMS = {
    job.__name__: job
    for job in (
        logins.score_logins,
        logins.swap_models,
        logins.limit_rate,
        sessions.score_session_events,
        sessions.upsert_profiles,
        sessions.count_decisions,
        sessions.expire_sessions,
        sessions.track_user_risk,
        signed.ingest_signed_logins,
        alerts.raise_takeover_alerts,
        retraining.retrain_and_promote,
        service.run_engine,
        service.serve,
        merging.merge_logs,
        merging.run_merged_engine,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark settings such as master and memory are configured through `spark-submit`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.settings = (
            _build_settings(args) if args.command in ("run", "stream") else None
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("authrisk").setLevel(logging.INFO)
    args.action(
        SparkSession.builder.appName(f"authrisk {args.command}").getOrCreate(), args
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    JOBS[args.name](*_build_job_arguments(spark, args))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name]
    job_args = _build_job_arguments(spark, args)
    if args.backfill:
        backfill(job, args.backfill, *job_args)
    queries = job(*job_args)
    if args.until_idle:
        drain(queries)
    else:
        with running(queries, args.trigger_seconds) as active_queries:
            for query in cycle(active_queries):
                if query.awaitTermination(1):
                    break


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.input)
    if args.output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(args.output)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = Store(spark, args.store).snapshot(args.version)
    if args.table is None:
        print(f"version {snapshot.version}, progress {snapshot.marks}")
        for name, table in snapshot.tables.items():
            print(f"{name}: {' '.join(table.parts)}")
    else:
        snapshot.read(args.table).show(truncate=40)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    Store(spark, args.store).compact()


def _build_job_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Inputs, Store, Settings]:
    inputs = Inputs(
        spark,
        args.input,
        args.models,
        args.landing,
        args.requests,
        args.batch_bytes,
        args.service,
    )
    settings = args.settings
    if args.config is not None:
        settings = settings_from_config(
            inputs.read("engine_configs"), args.config, settings
        )
    return inputs, Store(spark, args.output), settings


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(Settings)
        if field.name in args
    }
    return Settings(
        Thresholds(args.mfa, args.block),
        bucket=Bucket(args.capacity, args.refill_rate),
        **overrides,
    )


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    defaults = Settings()
    parser.set_defaults(landing=None, batch_bytes=None)
    option = parser.add_argument
    option(
        "--input", required=True, help="folder with a <table>.parquet for each input"
    )
    option(
        "--output",
        required=True,
        help="this job's store; a later run carries on from it",
    )
    option("--models", help="folder of model files, in place of the model_files table")
    option(
        "--requests",
        help="Parquet table of the users to export: user_id, and optionally request_seq",
    )
    option(
        "--service",
        help="store of the job or stream whose out-of-order rows are to be rescored",
    )
    option(
        "--config",
        help="take model, thresholds and decay from this row of engine_configs",
    )
    option(
        "--model-id",
        help="one model for all logins, in place of the model_loads history; '' for none",
    )
    option(
        "--mfa",
        type=float,
        default=defaults.thresholds.mfa,
        help="score from which a second factor is needed",
    )
    option(
        "--block",
        type=float,
        default=defaults.thresholds.block,
        help="score from which a request is refused",
    )
    option(
        "--timezone",
        default=defaults.timezone,
        help="zone in which login hours are read",
    )
    option(
        "--decay-rate",
        type=float,
        default=defaults.decay_rate,
        help="share of risk that one tick removes",
    )
    option(
        "--tick-seconds",
        type=int,
        default=defaults.tick_seconds,
        help="time between the service's ticks",
    )
    option(
        "--idle-seconds",
        type=int,
        default=defaults.idle_seconds,
        help="pause that ends a spell of activity",
    )
    option(
        "--limit-by",
        help="column that owns a token bucket: by default user_id for actions, ip_hash for logins",
    )
    option(
        "--capacity",
        type=float,
        default=defaults.bucket.capacity,
        help="tokens that a bucket holds",
    )
    option(
        "--refill-rate",
        type=float,
        default=defaults.bucket.refill_rate,
        help="tokens that a bucket gains a second",
    )
    option(
        "--seed",
        type=int,
        default=defaults.seed,
        help="fixes the samples and splits of training",
    )
    option(
        "--train-before",
        type=int,
        help="epoch second that parts training logins from trial logins",
    )
    option(
        "--drift-limit",
        type=float,
        default=defaults.drift_limit,
        help="feature drift that calls for a new model",
    )
    option(
        "--least-logins",
        type=int,
        default=defaults.least_logins,
        help="logins to gather before measuring drift",
    )
    option(
        "--least-verdicts",
        type=int,
        default=defaults.least_verdicts,
        help="verdicts of each kind to judge a model by",
    )
    option(
        "--incident-gap-seconds",
        type=int,
        default=defaults.incident_gap_seconds,
        help="pause that ends an incident",
    )
    option(
        "--retire-at",
        type=int,
        help="epoch second from which idleness is measured; by default now",
    )
    option(
        "--profile-idle-seconds",
        type=int,
        default=defaults.profile_idle_seconds,
        help="until a profile is archived",
    )
    option(
        "--session-idle-seconds",
        type=int,
        default=defaults.session_idle_seconds,
        help="until a session is archived",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="authrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(action=action)
        return command_parser

    _add_subcommands(
        add_command("run", _run_job, "run a batch job"),
        JOBS,
        _build_job_options_parser(),
    )

    stream_options = _build_job_options_parser()
    stream_options.add_argument(
        "--landing",
        required=True,
        help="folder with a <table>/ for each log, where files arrive",
    )
    stream_options.add_argument(
        "--backfill",
        nargs="+",
        metavar="LOG",
        help="first play these logs from the input folder",
    )
    stream_options.add_argument(
        "--batch-bytes",
        type=int,
        help="take a backlog in batches of about this size of each log",
    )
    stream_options.add_argument(
        "--hold-back",
        action="store_true",
        help="wait for the slowest log; all must send heartbeats",
    )
    stream_options.add_argument(
        "--most-lag",
        type=int,
        help="wait for a silent log only until another is so far ahead in seq",
    )
    stream_options.add_argument(
        "--state-partitions",
        type=int,
        help="parts of Spark's state store, fixed at the first start",
    )
    stream_options.add_argument(
        "--trigger-seconds", type=float, default=10, help="least time between batches"
    )
    stream_options.add_argument(
        "--until-idle", action="store_true", help="process what has arrived, then stop"
    )
    _add_subcommands(
        add_command("stream", _run_stream, "run a stream job"), STREAMS, stream_options
    )

    query_options = argparse.ArgumentParser(add_help=False)
    query_options.add_argument(
        "--input", required=True, help="folder with a <table>.parquet for each input"
    )
    query_options.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    _add_subcommands(
        add_command(
            "query", _run_query, "run a ready-made query with the default settings"
        ),
        discover_queries(),
        query_options,
    )

    show_parser = add_command(
        "show", _show, "list the tables of a store, or show the first rows of one"
    )
    show_parser.add_argument("store")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--version", type=int, help="an earlier commit")

    add_command(
        "compact", _compact, "rewrite each table of an idle store as a single part"
    ).add_argument("store")
    return parser


def _add_subcommands(
    command_parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable],
    options_parser: argparse.ArgumentParser,
) -> None:
    """Register each function as a subcommand, using its docstring as the help text."""
    subparsers = command_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in functions.items():
        description = inspect.getdoc(function)
        subparsers.add_parser(
            name,
            parents=[options_parser],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
