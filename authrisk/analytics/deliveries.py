"""Measure how many calls a lag limit would quarantine, using a collector's delivery records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag

from authrisk.operators.call_order import compute_batch_watermarks, delivered_calls
from authrisk.runtime import broadcast_if_small, materialize_to_parquet


def simulate_lag_limits(
    deliveries: DataFrame, logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the `calls` per log that a merge would quarantine as `out_of_order` for each `most_lag` of 1, 2, 4, ...

    `given_up` counts the quarantined calls that would have been accepted with no lag limit. Each log's results end at
    the first limit where `given_up` is 0. Redeliveries are deduplicated, heartbeats only advance the watermarks, and a
    log without calls produces no rows.

    The merge is not replayed: a call is `given_up` if and only if the fastest log was at least `most_lag` ahead before
    it arrived. Calls are therefore bucketed once by the bit length of that lead, and the results for every limit are
    derived from that small histogram.
    """
    deliveries = deliveries.where(col("log_name").isin(*logs))
    previous_watermarks = (
        lag(column).over(Window.orderBy("batch_no")).alias(column)
        for column in ("slowest", "fastest")
    )
    watermarks = compute_batch_watermarks(deliveries, dict.fromkeys(logs)).select(
        col("batch_no").alias("landed_batch"), *previous_watermarks
    )
    calls = delivered_calls(
        deliveries, {name: df.select("seq") for name, df in logs.items()}
    )

    is_behind_watermark = expr("(seq <= slowest) IS TRUE")
    lead_bits = expr(
        "if(slowest < seq AND seq < fastest, length(bin(fastest - seq)), 0)"
    )
    lead_histogram = (
        calls.join(
            broadcast_if_small(materialize_to_parquet(watermarks)), "landed_batch"
        )
        .groupBy(
            "log_name",
            is_behind_watermark.alias("is_passed"),
            lead_bits.alias("lead_bits"),
        )
        .count()
        .withColumn(
            "last_power", F.max("lead_bits").over(Window.partitionBy("log_name"))
        )
        .withColumn("power", explode(expr("sequence(0, least(last_power, 62))")))
    )
    return lead_histogram.groupBy(
        "log_name", expr("shiftleft(1L, power) AS most_lag")
    ).agg(
        F.sum("count").alias("calls"),
        expr("sum(if(is_passed OR lead_bits > power, count, 0)) AS out_of_order"),
        expr("sum(if(lead_bits > power, count, 0)) AS given_up"),
    )
