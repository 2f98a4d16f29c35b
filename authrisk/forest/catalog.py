"""Validation and decoding for a table of model files (`model_id`, `file_bytes`)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from authrisk.forest.model_file import decode
from authrisk.forest.trees import Trees
from authrisk.runtime import collect_if_small, get_size_limit

NODE_SCHEMA = (
    "tree_id int, node_pos int, left_child int, right_child int, feature_index int, threshold float, "
    "path_length float, depth int"
)


def build_node_columns(trees: Trees) -> dict[str, pa.Array]:
    """Convert `trees` to Arrow columns matching `NODE_SCHEMA`.

    Path length is null for internal nodes, split columns are null for leaves, and depth is null for unreachable nodes.
    """
    depths = trees.depths()
    splits = {
        name: trees.nodes[name].astype(np.int32)
        for name in ("left_child", "right_child", "feature_index")
    }
    return {
        "tree_id": pa.array(trees.tree_id, pa.int32()),
        "node_pos": pa.array(trees.position, pa.int32()),
        **{
            name: pa.array(values, mask=trees.is_leaf)
            for name, values in splits.items()
        },
        "threshold": pa.array(trees.nodes["threshold"], mask=trees.is_leaf),
        "path_length": pa.array(trees.nodes["path_length"], mask=~trees.is_leaf),
        "depth": pa.array(depths, pa.int32(), mask=depths < 0),
    }


def decode_model_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, str, Trees | None]]:
    """Yield the model ID, validation status and decoded trees (None if invalid) for each file."""
    for batch in batches:
        for model_id, file_bytes in zip(batch["model_id"], batch["file_bytes"]):
            yield model_id.as_py(), *decode(file_bytes.as_py())


def fits_broadcast_limit(files: DataFrame) -> bool:
    """Whether all the files together stay within `spark.authrisk.broadcastModelBytes`."""
    sizes = collect_if_small(files.selectExpr("coalesce(length(file_bytes), 0)"))
    return sizes is not None and sum(size for (size,) in sizes) <= get_size_limit(
        files.sparkSession, "broadcastModelBytes"
    )


def validate_forests(files: DataFrame) -> DataFrame:
    """Return each file's validation status as `verdict`, with `tree_count` and `node_count` for valid files."""

    def validate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_id, status, trees in decode_model_files(batches):
            counts = pa.array(
                [len(trees.roots), len(trees.nodes)] if trees else [None, None],
                pa.int32(),
            )
            columns = {
                "model_id": [model_id],
                "verdict": [status],
                "tree_count": counts[:1],
                "node_count": counts[1:],
            }
            yield pa.record_batch(columns)

    return files.mapInArrow(
        validate_batches,
        "model_id string, verdict string, tree_count int, node_count int",
    )


def import_forests(files: DataFrame) -> DataFrame:
    """Return one row per node of each valid file, with `model_id` and the `NODE_SCHEMA` columns."""

    def extract_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_id, _, trees in decode_model_files(batches):
            if trees:
                yield pa.record_batch(
                    {
                        "model_id": pa.repeat(model_id, len(trees.nodes)),
                        **build_node_columns(trees),
                    }
                )

    return files.mapInArrow(extract_nodes, f"model_id string, {NODE_SCHEMA}")
