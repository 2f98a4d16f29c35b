"""Binary file format for a single forest. Files come from external sources and are treated as untrusted input."""

import struct
import zlib

import numpy as np

from authrisk.forest.trees import NODE_DTYPE, Trees
from authrisk.functions.features import FEATURES

# Little-endian header: magic, version, tree count, feature count, data offset, CRC-32 of the body, 8 reserved bytes.
# Readers ignore the version and the data offset; nodes always follow the header.
HEADER_FORMAT = "<4sIIIII8x"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAGIC = b"ISOF"
VERSION = 1

VALID = "valid"


def decode(file_bytes: bytes | None) -> tuple[str, Trees | None]:
    """Parse a model file and return its validation status and trees (None if invalid).

    Nodes before the first root, trees beyond the header's tree count and a truncated final node are ignored.
    """
    if file_bytes is None or len(file_bytes) < HEADER_BYTES + NODE_DTYPE.itemsize:
        return "too_short", None
    magic, _, tree_count, feature_count, _, checksum = struct.unpack_from(
        HEADER_FORMAT, file_bytes
    )
    body = file_bytes[HEADER_BYTES:]
    nodes = np.frombuffer(body, NODE_DTYPE, count=len(body) // NODE_DTYPE.itemsize)
    tree_offsets = np.append(np.flatnonzero(nodes["node_id"] == 0), len(nodes))
    checks = {
        "bad_magic": magic == MAGIC,
        "bad_feature_count": feature_count == len(FEATURES),
        "bad_checksum": zlib.crc32(body) == checksum,
        "bad_tree_count": 0 < tree_count < len(tree_offsets),
    }
    for error_code, passed in checks.items():
        if not passed:
            return error_code, None
    trees = Trees(nodes[tree_offsets[0] : tree_offsets[tree_count]])
    return (VALID, trees) if _is_safe_to_traverse(trees) else ("bad_nodes", None)


def _is_safe_to_traverse(trees: Trees) -> bool:
    internal_nodes = trees.nodes[~trees.is_leaf]
    leaves = trees.nodes[trees.is_leaf]
    tree_ends = np.append(trees.roots[1:], len(trees.nodes))[trees.tree_id]
    return bool(
        (trees.children < tree_ends[:, None]).all()
        and (internal_nodes["feature_index"] < len(FEATURES)).all()
        and np.isfinite(internal_nodes["threshold"]).all()
        and np.isfinite(leaves["path_length"]).all()
        and not trees.has_cycle()
    )


def encode(trees: Trees) -> bytes:
    """Serialize `trees` to the binary format read by `decode`."""
    body = trees.nodes.tobytes()
    return (
        struct.pack(
            HEADER_FORMAT,
            MAGIC,
            VERSION,
            len(trees.roots),
            len(FEATURES),
            HEADER_BYTES,
            zlib.crc32(body),
        )
        + body
    )
