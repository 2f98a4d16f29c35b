"""Keeping the logs of one stream in step, so that none takes effect ahead of another.

Each log arrives in its own `seq` order, at its own pace. A log has *delivered* up to the greatest `seq` that it has
brought, in a row or in a heartbeat. The *frontier* is the least of those among the logs that may still bring more. Up
to it, the common order is known to be complete. Rows beyond it wait in `<log>_held`, and are handed on once it reaches
them. The frontier and the held rows are committed with the batch's results, so a stop loses or repeats neither.

With a `most_lag`, a silent log is given up on as far as it trails the leading one by more than that. The limit is in
`seq` and not in seconds, so a batch that is repeated after a stop comes to the same frontier.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from authrisk.plans.increments import filter_after_watermark, max_watermark
from authrisk.runtime import union_all
from authrisk.schemas import BEFORE_LOG, HEARTBEAT
from authrisk.settings import Settings
from authrisk.sources.store import Transaction

logger = logging.getLogger(__name__)

FRONTIER = "frontier"

# Says whether a log that has delivered up to some `seq`, or nothing yet, has landed more that is still unread.
BacklogCheck = Callable[[str, int | None], bool]


def delivery_watermark_key(log: str) -> str:
    """The name of the store's mark that says how far a log has delivered."""
    return f"{log}_delivered"


def overdue_seq(
    delivered: Mapping[str, int | None], most_lag: int | None
) -> int | None:
    """The `seq` up to which no silent log is awaited any longer, or None if there is none."""
    leading = max_watermark(*delivered.values())
    return (
        None
        if most_lag is None or leading is None
        else max(leading - most_lag, BEFORE_LOG)
    )


def release_buffered_rows(
    run: Transaction,
    arrivals: Mapping[str, DataFrame],
    settings: Settings,
    has_backlog: BacklogCheck,
) -> dict[str, DataFrame]:
    """Move the frontier on, hold back what lies beyond it, and return each log's rows up to it, held ones included.

    Of the rows that earlier batches held, only those of the batches that the frontier cuts into are written again.

    Args:
        run: Keeps the marks and the held rows.
        arrivals: What a batch has of each log, with the column `heartbeat`.
        settings: Whether, and how far, a silent log is awaited.
        has_backlog: Tells the logs that are merely unread, which are always awaited.
    """
    firsts, lasts = _get_arrival_seq_ranges(arrivals)
    delivered = {
        log: max_watermark(
            run.marks.get(delivery_watermark_key(log)),
            lasts[log, False],
            lasts[log, True],
        )
        for log in arrivals
    }
    bounds = list(_frontier_bounds(delivered, settings, has_backlog))
    reached = (
        None
        if None in bounds
        else min(bounds, default=max_watermark(*delivered.values()))
    )
    earlier = run.marks.get(FRONTIER)
    frontier = max_watermark(earlier, reached)
    run.marks |= {FRONTIER: frontier} | {
        delivery_watermark_key(log): mark for log, mark in delivered.items()
    }

    released = {}
    is_due = col("seq") <= lit(frontier)
    for log, arrived in arrivals.items():
        rows = drop_heartbeats(arrived)
        table = f"{log}_held"
        released[log] = rows.where(is_due)
        runs_ahead = max_watermark(frontier, lasts[log, False]) != frontier
        ahead = (
            filter_after_watermark(rows, frontier).dropDuplicates(["seq"])
            if runs_ahead
            else rows.limit(0)
        )
        if table in run.before.tables and run.before.tables[table].parts:
            if runs_ahead:
                ahead = ahead.join(
                    run.before.read(table).where(col("seq") >= firsts[log, False]),
                    "seq",
                    "left_anti",
                )
            if frontier != earlier:
                released[log] = released[log].unionByName(run.take_out(table, is_due))
        if runs_ahead or table not in run.before.tables:
            run.append(table, ahead)
    return released


def drop_heartbeats(arrived: DataFrame) -> DataFrame:
    """The real rows of a log, in its own columns."""
    return arrived.where(~col(HEARTBEAT)).drop(HEARTBEAT)


def _frontier_bounds(
    delivered: Mapping[str, int | None], settings: Settings, has_backlog: BacklogCheck
) -> Iterator[int | None]:
    """How far each log that is awaited lets the frontier go: None if nowhere yet."""
    overdue = overdue_seq(delivered, settings.most_lag)
    for log, mark in delivered.items():
        if (
            settings.awaits_silent_logs and max_watermark(mark, overdue) == mark
        ) or has_backlog(log, mark):
            yield mark
        elif settings.awaits_silent_logs:
            logger.warning(
                "%s has delivered up to seq %s, and is no longer awaited up to %d",
                log,
                mark,
                overdue,
            )
            yield overdue


def _get_arrival_seq_ranges(
    arrivals: Mapping[str, DataFrame],
) -> list[dict[tuple[str, bool], int | None]]:
    """The least and the greatest `seq`, or None, by log and by whether it is a heartbeat's, in one job."""
    named = union_all(
        rows.select(lit(log).alias("log"), HEARTBEAT, "seq")
        for log, rows in arrivals.items()
    )
    firsts = defaultdict(lambda: None)
    lasts = defaultdict(lambda: None)
    for log, is_heartbeat, first, last in (
        named.groupBy("log", HEARTBEAT).agg(F.min("seq"), F.max("seq")).collect()
    ):
        firsts[log, is_heartbeat], lasts[log, is_heartbeat] = first, last
    return [firsts, lasts]
