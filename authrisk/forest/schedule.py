"""Point-in-time lookup of the active model from a history of load requests, some of which may fail."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, expr, lit

from authrisk.forest.catalog import validate_forests
from authrisk.forest.scoring import FixedModel, Forests
from authrisk.operators.milestones import AsOfLookup
from authrisk.schemas import BEFORE_LOG


class ModelSchedule:
    """Resolves the active model in `forests` from load requests (`seq`, `model_id`).

    Loading a valid model activates it for logins with a strictly greater `seq`. Any other request fails and leaves
    the previous model, if any, active.
    """

    def __init__(self, forests: Forests, load_requests: DataFrame) -> None:
        is_valid_model = equal_null(col("model_id").isin(forests.ids), lit(True))
        self.forests = forests
        self._failures = load_requests.where(~is_valid_model)
        self._swaps = AsOfLookup(
            load_requests.where(is_valid_model).select("seq", "model_id")
        )

    def assign(self, logins: DataFrame) -> DataFrame:
        """Add the active `model_id` as of each row's `seq`, and the `load_seq` of the request that loaded it."""
        with_load = self._swaps.latest_before(logins, "_load", col("seq"))
        return with_load.selectExpr(
            "*", "_load.model_id", "_load.seq AS load_seq"
        ).drop("_load")

    def score(self, logins: DataFrame) -> DataFrame:
        """Add `model_id` and `ml_score`."""
        return self.forests.score(self.assign(logins).drop("load_seq"))

    def current(self) -> FixedModel:
        """Return the active model after the last load request."""
        last_load = self._swaps.last()
        return self.forests.fixed(last_load and last_load.model_id)

    def count_failures(self, assigned_logins: DataFrame) -> DataFrame:
        """Add `failed_loads` to the output of `assign`: the number of failed requests since the model was loaded."""
        failure_lookup = AsOfLookup(self._failures.select("seq"))
        with_counts = failure_lookup.count_before(
            assigned_logins, "_by_now", col("seq")
        )
        with_counts = failure_lookup.count_before(
            with_counts, "_by_load", coalesce("load_seq", lit(BEFORE_LOG))
        )
        return with_counts.withColumn(
            "failed_loads", expr("bigint(_by_now - _by_load)")
        ).drop("_by_now", "_by_load")

    def failed_loads(self) -> DataFrame:
        """Return failed requests with a `reason`: no_model_named, unknown_model, or the file's validation status."""
        statuses = validate_forests(self.forests.files).select("model_id", "verdict")
        reason = expr(
            "if(model_id IS NULL, 'no_model_named', coalesce(verdict, 'unknown_model')) AS reason"
        )
        return (
            self._failures.distinct()
            .join(statuses, "model_id", "left")
            .select(*self._failures.columns, reason)
        )
