"""Distributed scoring with isolation forests."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from authrisk.forest.catalog import (
    decode_model_files,
    fits_broadcast_limit,
    validate_forests,
)
from authrisk.forest.model_file import VALID
from authrisk.forest.trees import SAMPLE_ROWS, Trees, average_path_length
from authrisk.functions.features import FEATURES
from authrisk.runtime import broadcast_if_small, truncate_lineage, union_all

# Target number of rows scored per model replica when the models are too large to broadcast.
BLOCK_ROWS = 250_000

# Capped because valid model IDs are embedded in query plans.
MAX_MODELS = 100_000

_HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
_USABLE_MODEL_ID = f"if({_HAS_FEATURES}, model_id, NULL)"


@dataclass(frozen=True)
class _TreeTraversal:
    """Traverses the trees of each row's model and reduces the leaves reached to one `result_type` value per row."""

    summarise: Callable[[Trees, np.ndarray], pa.Array]
    result_type: DataType

    def __call__(
        self,
        nodes_by_model: Mapping[str, np.ndarray],
        model_ids: pa.Array,
        *columns: pa.Array,
    ) -> pa.Array:
        features = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        encoded_ids = model_ids.dictionary_encode()
        model_indices = encoded_ids.indices.fill_null(-1).to_numpy()
        # Compute results per model, then restore the input order. Index 0 holds a null for rows without a model.
        results = [pa.nulls(1, to_arrow_type(self.result_type))]
        result_indices = np.zeros(len(model_ids), np.intp)
        for model_index, model_id in enumerate(encoded_ids.dictionary.to_pylist()):
            if model_id in nodes_by_model:
                row_indices, trees = np.flatnonzero(
                    model_indices == model_index
                ), Trees(nodes_by_model[model_id])
                result_indices[row_indices] = sum(map(len, results)) + np.arange(
                    len(row_indices)
                )
                results += [
                    self.summarise(trees, leaves)
                    for leaves in trees.leaves(features[row_indices])
                ]
        return pa.concat_arrays(results).take(result_indices)


def _mean_path_lengths(trees: Trees, leaves: np.ndarray) -> pa.Array:
    return pa.array(
        trees.nodes["path_length"].astype(np.float64).take(leaves).mean(axis=1)
    )


def _leaf_positions(trees: Trees, leaves: np.ndarray) -> pa.Array:
    offsets = np.arange(0, leaves.size + 1, leaves.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, trees.position.take(leaves.ravel()).astype(np.int32)
    )


def _load_valid_nodes(files: pa.Table) -> dict[str, np.ndarray]:
    return {
        model_id: trees.nodes
        for model_id, _, trees in decode_model_files(files.to_batches())
        if trees
    }


class Forests:
    """The valid models in a table of model files, used to score rows that have a `model_id` and the feature columns.

    If the total file size is within `spark.authrisk.broadcastModelBytes`, the models are broadcast to avoid a shuffle.
    Otherwise the rows are shuffled into blocks, and each block is cogrouped with its model file.

    Attributes:
        ids: Sorted IDs of the valid models.
    """

    def __init__(self, files: DataFrame) -> None:
        self.files = files = files.select("model_id", "file_bytes")
        if fits_broadcast_limit(files):
            nodes_by_model = _load_valid_nodes(files.toArrow())
            self._shipped = files.sparkSession.sparkContext.broadcast(nodes_by_model)
            self.ids = sorted(nodes_by_model)
        else:
            self._shipped = None
            valid_models = validate_forests(files).where(col("verdict") == VALID)
            self.ids = sorted(
                row.model_id
                for row in valid_models.select("model_id").take(MAX_MODELS + 1)
            )
            if len(self.ids) > MAX_MODELS:
                raise ValueError(
                    f"one job cannot use more than {MAX_MODELS} valid models"
                )

    def fixed(self, model_id: str | None) -> "FixedModel":
        """Return a scorer that uses `model_id` for all logins, or no model if the ID is not valid."""
        return FixedModel(self, model_id if model_id in self.ids else None)

    def each(self, model_ids: Iterable[str | None]) -> "EachModel":
        """Return a scorer that applies each model to every login. A None ID means scoring without a model."""
        return EachModel(self, tuple(model_ids))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `ml_score`, which approaches 1 for anomalous rows and is 0 if the model or any feature is missing."""
        score = expr(
            f"float(coalesce(pow(2, -_reached / {average_path_length(SAMPLE_ROWS)!r}D), 0))"
        )
        with_path_length = self._descend(
            df, _TreeTraversal(_mean_path_lengths, DoubleType())
        )
        return with_path_length.withColumn("ml_score", score).drop("_reached")

    def leaves(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per tree in its model, with `tree_id` and the reached leaf's `node_pos`."""
        with_leaves = self._descend(
            df, _TreeTraversal(_leaf_positions, ArrayType(IntegerType()))
        )
        return with_leaves.select(
            *df.columns, posexplode("_reached").alias("tree_id", "node_pos")
        )

    def _descend(self, df: DataFrame, traversal: _TreeTraversal) -> DataFrame:
        broadcast_nodes = self._shipped
        if broadcast_nodes is None:
            return self._descend_in_blocks(df, traversal)

        def traverse(*columns: pa.Array) -> pa.Array:
            return traversal(broadcast_nodes.value, *columns)

        return df.withColumn(
            "_reached",
            arrow_udf(traverse, traversal.result_type)(
                expr(_USABLE_MODEL_ID), *FEATURES
            ),
        )

    def _descend_in_blocks(self, df: DataFrame, traversal: _TreeTraversal) -> DataFrame:
        def traverse(block: pa.Table, model_file: pa.Table) -> pa.Table:
            inputs = (block[name].combine_chunks() for name in ("model_id", *FEATURES))
            return block.append_column(
                "_reached", traversal(_load_valid_nodes(model_file), *inputs)
            )

        df = truncate_lineage(df)
        has_model = expr(f"{_USABLE_MODEL_ID} IS NOT NULL")
        block_count = ceil(count("*") / BLOCK_ROWS).alias("_blocks")
        counts = truncate_lineage(
            df.where(has_model).groupBy("model_id").agg(block_count)
        )
        blocks = df.where(has_model).join(broadcast_if_small(counts), "model_id")
        blocks = blocks.withColumn("_block", pmod(xxhash64(*df.columns), "_blocks"))
        replicas = self.files.join(counts, "model_id").withColumn(
            "_block", expr("explode(sequence(0, _blocks - 1))")
        )
        cogrouped = blocks.groupBy("model_id", "_block").cogroup(
            replicas.groupBy("model_id", "_block")
        )
        schema = StructType(
            [*blocks.schema, StructField("_reached", traversal.result_type)]
        )
        return union_all(
            [
                df.where(~has_model),
                cogrouped.applyInArrow(traverse, schema).drop("_blocks", "_block"),
            ]
        )


@dataclass(frozen=True)
class FixedModel:
    """Scores all logins with a single model from `forests`, or with no model."""

    forests: Forests
    model_id: str | None

    def assign(self, logins: DataFrame) -> DataFrame:
        """Add `model_id`."""
        return logins.withColumn("model_id", lit(self.model_id).cast("string"))

    def score(self, logins: DataFrame) -> DataFrame:
        """Add `model_id` and `ml_score`."""
        return self.forests.score(self.assign(logins))


@dataclass(frozen=True)
class EachModel:
    """Scores every login with each of several models from `forests`."""

    forests: Forests
    model_ids: tuple[str | None, ...]

    def score(self, logins: DataFrame) -> DataFrame:
        """Return one row per login and model, with `model_id` and `ml_score`."""
        model_ids = lit(list(self.model_ids)).cast("array<string>")
        return self.forests.score(logins.withColumn("model_id", explode(model_ids)))
