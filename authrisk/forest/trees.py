"""One forest as NumPy arrays, for use inside a task."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np

# A node as it is stored, little-endian. Children count from the root of their tree, which has node_id 0.
NODE_DTYPE = np.dtype(
    [
        ("node_id", "<u4"),
        ("left_child", "<u4"),
        ("right_child", "<u4"),
        ("feature_index", "<u4"),
        ("threshold", "<f4"),
        ("path_length", "<f4"),
    ]
)
NO_CHILD = 0xFFFFFFFF

# Scores assume that every tree was grown on this many rows. Euler's constant is used to ten decimals.
SAMPLE_ROWS = 256
EULER_GAMMA = 0.5772156649

# Training stops at the height of a balanced tree. Trees from elsewhere may be far deeper.
MAX_DEPTH = int(math.log2(SAMPLE_ROWS))

# Rows times trees that descend together: few enough for the working arrays to stay in the processor's cache.
_TRAVERSALS_PER_BLOCK = 49_152


def average_path_length(rows: int) -> float:
    """How many more random splits it takes, on average, to isolate one of `rows` rows."""
    return (
        rows - 1.0
        if rows <= 2
        else 2 * (math.log(rows - 1) + EULER_GAMMA) - 2 * (rows - 1) / rows
    )


class Trees:
    """Consecutive whole trees. Nodes are addressed by their index in `nodes`."""

    def __init__(self, nodes: np.ndarray) -> None:
        index = np.arange(len(nodes))
        self.nodes = nodes
        self.roots = index[nodes["node_id"] == 0]
        self.tree_id = np.searchsorted(self.roots, index, side="right") - 1
        self.position = index - self.roots[self.tree_id]
        self.is_leaf = nodes["left_child"] == NO_CHILD
        stored = (
            np.column_stack([nodes["left_child"], nodes["right_child"]])
            + self.roots[self.tree_id, None]
        )
        # A leaf is its own child, so walks of unequal length can advance in step.
        self.children = np.where(self.is_leaf[:, None], index[:, None], stored)

    def has_cycle(self) -> bool:
        """Whether any links, reachable or not, are left after peeling off nodes without a parent again and again."""
        parents = np.bincount(
            self.children[~self.is_leaf].ravel(), minlength=len(self.nodes)
        )
        layer = np.flatnonzero(parents == 0)
        while len(layer):
            below, links = np.unique(
                self.children[layer[~self.is_leaf[layer]]], return_counts=True
            )
            parents[below] -= links
            layer = below[parents[below] == 0]
        return bool(parents.any())

    def depths(self) -> np.ndarray:
        """The least number of links from the root to each node, or -1 if it cannot be reached."""
        depths = np.full(len(self.nodes), -1)
        layer, depth = self.roots, 0
        while len(layer):
            depths[layer] = depth
            below = np.unique(self.children[layer])
            layer, depth = below[depths[below] < 0], depth + 1
        return depths

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """The leaf that each row of `features` reaches in each tree, as rows-by-trees blocks.

        A row goes left only if its feature is strictly below the threshold.
        """
        # Every node has two slots, one per outcome of its split, so adding the outcome selects the child.
        feature_at = (
            np.where(self.is_leaf, 0, self.nodes["feature_index"])
            .astype(np.intp)
            .repeat(2)
        )
        threshold_at = self.nodes["threshold"].repeat(2)
        next_slot = 2 * self.children.ravel()
        # All indexes are in range; "wrap" is merely NumPy's fastest way to look them up.
        pick = partial(np.take, mode="wrap")
        block_rows = max(1, _TRAVERSALS_PER_BLOCK // len(self.roots))
        for start in range(0, len(features), block_rows):
            block = features[start : start + block_rows]
            row_offsets = np.arange(0, block.size, block.shape[1]).repeat(
                len(self.roots)
            )
            slot = np.tile(2 * self.roots, len(block))
            for level in range(len(self.nodes)):
                if level >= MAX_DEPTH and self.is_leaf[slot >> 1].all():
                    break
                slot += pick(block, pick(feature_at, slot) + row_offsets) >= pick(
                    threshold_at, slot
                )
                slot = pick(next_slot, slot)
            yield slot.reshape(len(block), -1) >> 1
