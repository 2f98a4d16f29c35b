"""Model hot-swapping for a running stream. Load requests take effect both between and within batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from authrisk.forest.schedule import ModelSchedule
from authrisk.forest.scoring import Forests
from authrisk.plans.increments import Increment
from authrisk.runtime import truncate_lineage


class LiveModels:
    """The models available to one batch: those it requests, plus previously loaded ones that logins may still need.

    Each request snapshots its model file to `live_models`, under an ID prefixed with the request's `seq`. Corrupting or
    replacing the source file then has no effect, even across a restart, until it is requested again. Failed requests go
    to `failed_model_loads`. The stream's first batch also processes the `initial` requests.
    """

    def __init__(self, increment: Increment, initial: DataFrame | None = None) -> None:
        stored_models = increment.run.before.get("live_models")
        requests = increment.logs["model_loads"]
        if stored_models is None and initial is not None:
            requests = requests.unionByName(initial)
        if stored_models is None or increment.has_rows("model_loads"):
            self._schedule = _load_requested_models(
                requests.distinct(), increment, stored_models
            )
        else:
            self._schedule = ModelSchedule(Forests(stored_models), stored_models)

    def score(self, logins: DataFrame) -> DataFrame:
        """Score logins, adding the `model_id` and `ml_score` columns."""
        return _strip_model_id_prefix(self._schedule.score(logins))


def _load_requested_models(
    requests: DataFrame, increment: Increment, stored_models: DataFrame | None
) -> ModelSchedule:
    versioned_id = expr("concat(seq, ':', model_id)")
    models = requests.join(increment.inputs.read("model_files"), "model_id").withColumn(
        "model_id", versioned_id
    )
    loads = requests.withColumn("model_id", versioned_id)
    if stored_models is not None:
        models = models.unionByName(stored_models)
        loads = loads.unionByName(stored_models.drop("file_bytes"))
    models = truncate_lineage(models)
    schedule = ModelSchedule(Forests(models), loads)

    increment.run.append(
        "failed_model_loads", _strip_model_id_prefix(schedule.failed_loads())
    )
    valid_models = models.where(col("model_id").isin(schedule.forests.ids))
    active_model_seq = (
        valid_models.where(col("seq") < lit(increment.run.marks["logins"]))
        .agg(F.max("seq"))
        .scalar()
    )
    increment.run.replace(
        "live_models",
        valid_models.where(coalesce(col("seq") >= active_model_seq, lit(True))),
    )
    return schedule


def _strip_model_id_prefix(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "model_id", expr("substring(model_id, instr(model_id, ':') + 1)")
    )
