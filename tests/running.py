"""Helpers for running Spark jobs in tests."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from authrisk.schemas import TABLES

# Thresholds low enough that the synthetic traffic has hot keys and its state is too large for a full rewrite.
LARGE_INPUT_OVERRIDES = {"smallInputBytes": 0, "hotKeyRows": 20, "wholeStateBytes": 0}


@contextmanager
def configured(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def override_limits(spark, **limits):
    return configured(
        spark, {f"spark.authrisk.{name}": value for name, value in limits.items()}
    )


def run_selected(request, run_job):
    """Return futures of `run_job(name)` for the `name` parameter of each selected test using the calling fixture.

    Scheduling overhead dominates jobs on small tables, so running them concurrently is much faster.
    """
    names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in reversed(names)}


def table(spark, name, rows):
    """Create a DataFrame for input table `name` from dicts, or tuples in schema order."""
    schema = to_arrow_schema(TABLES[name])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_per_task(df):
    """Return the output row count of each non-empty task in the final stage."""
    return list(
        Counter(
            df.selectExpr("*", "spark_partition_id() AS task")
            .toArrow()["task"]
            .to_pylist()
        ).values()
    )


def drop_last_checkpoint_commit(root):
    """Delete each checkpoint's last commit to simulate a crash after the store commits but before Spark does."""
    for commits_dir in root.glob("**/_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
