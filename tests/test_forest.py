"""Tests for model files, scoring and training. The corrupt files are synthetic."""

import math
import random
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from authrisk.forest.catalog import import_forests
from authrisk.forest.model_file import decode, encode
from authrisk.forest.scoring import Forests
from authrisk.functions.features import FEATURES
from authrisk.sources.model_folder import (
    read_model_folder,
    write_model,
    write_model_folder,
)
from tests.brute_force import basics
from tests.compare import assert_rows_equal, collect_column
from tests.made_up import LEAF, leaf, make_model_file, random_tree, split
from tests.running import table

STUMP = [split(1, 2, 0, 0.5), leaf(1), leaf(2)]
UNREACHABLE_NODE = struct.pack("<4I2f", 5, 99, 99, 99, math.nan, 0)

MODEL_FILES_BY_STATUS = {
    "too_short": [None, b"", make_model_file(STUMP)[:55]],
    "bad_magic": [make_model_file(STUMP, magic=b"FOSI", features=5)],
    "bad_feature_count": [make_model_file(STUMP, features=5)],
    "bad_checksum": [make_model_file(STUMP)[:-1] + b"\xff"],
    "bad_tree_count": [
        make_model_file(STUMP, tree_count=count) for count in (0, 2, 2**32 - 1)
    ],
    "bad_nodes": [
        make_model_file([split(1, 3, 0, 0.5), leaf(1), leaf(2)], STUMP),
        make_model_file([split(1, LEAF, 0, 0.5), leaf(1)]),
        make_model_file([split(1, 1, 6, 0.5), leaf(1)]),
        make_model_file([split(1, 1, 0, math.inf), leaf(1)]),
        make_model_file([leaf(math.nan)]),
        make_model_file([leaf(1), split(2, 0, 0, 0.5), split(1, 0, 0, 0.5)]),
    ],
    "valid": [
        make_model_file(STUMP, version=7, offset=99),
        make_model_file(STUMP, before=UNREACHABLE_NODE, after=b"half a node"),
        make_model_file(STUMP, [leaf(math.nan)], tree_count=1),
        make_model_file([split(2, 2, 0, 0.5), leaf(1), split(1, 1, 1, 0.5)]),
        make_model_file([(LEAF, 99, 99, math.nan, 3.0)]),
    ],
}


@pytest.mark.parametrize("verdict", MODEL_FILES_BY_STATUS)
def test_decode_returns_validation_status(verdict):
    assert [decode(content)[0] for content in MODEL_FILES_BY_STATUS[verdict]] == [
        verdict
    ] * len(MODEL_FILES_BY_STATUS[verdict])


_INDEX_STRATEGY = st.sampled_from([0, 1, 1, 2, 2, 3, 4, LEAF, LEAF, LEAF, LEAF])
_NUMBER_STRATEGY = st.sampled_from([0.25, 0.5, 0.75, 3.0, 9.0, -1.0, 0.0, math.inf])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            _INDEX_STRATEGY,
            _INDEX_STRATEGY,
            st.integers(0, 6),
            _NUMBER_STRATEGY,
            _NUMBER_STRATEGY,
        ),
        max_size=8,
    ),
    st.integers(1, 2),
)
def test_node_validation_and_traversal_match_brute_force(nodes, tree_count):
    body = b"".join(struct.pack("<4I2f", *node) for node in nodes)
    content = (
        struct.pack("<4s5I8x", b"ISOF", 1, tree_count, 6, 32, zlib.crc32(body)) + body
    )
    (status, trees), (expected_status, reference_trees) = decode(
        content
    ), basics.parse_forest(content)
    assert status == expected_status
    if trees:
        (leaves,) = trees.leaves(np.full((1, 6), 0.5, np.float32))
        assert trees.position[leaves[0]].tolist() == [
            basics.find_leaf(tree, [0.5] * 6) for tree in reference_trees
        ]


def test_traversal_reaches_leaves_of_very_deep_tree():
    # Each internal node routes low values to the next node in the chain and all other values to a leaf.
    chain = [
        node
        for index in range(0, 400, 2)
        for node in (split(index + 2, index + 1, 0, 1 - index / 400), leaf(index))
    ]
    _, trees = decode(make_model_file([*chain, leaf(400)], STUMP))
    (leaves,) = trees.leaves(
        np.array([[value] * 6 for value in (1, 0.5, 0)], np.float32)
    )
    assert trees.nodes["path_length"][leaves].tolist() == [[0, 2], [200, 2], [400, 1]]


def test_model_file_decode_encode_round_trip():
    content = make_model_file(
        *(random_tree(random.Random(seed), 4) for seed in range(5))
    )
    assert encode(decode(content)[1]) == content


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_scoring_uses_each_rows_model_and_defaults_to_zero(
    spark, set_limits, monkeypatch, broadcast_bytes
):
    set_limits(broadcastModelBytes=broadcast_bytes)
    monkeypatch.setattr("authrisk.forest.scoring.BLOCK_ROWS", 1)
    forests = Forests(
        table(
            spark,
            "model_files",
            [
                ("short", make_model_file([leaf(0)])),
                ("long", make_model_file([leaf(1e4)])),
                ("bad", b""),
            ],
        )
    )
    input_df = spark.sql("""
        VALUES (1, 'long', 0F), (2, 'short', 0F), (3, 'bad', 0F), (4, NULL, 0F), (5, 'short', NULL), (6, 'short', 1F)
        AS rows(seq, model_id, value)
    """)
    scored_df = forests.score(
        input_df.selectExpr(
            "seq", "model_id", *(f"value AS {name}" for name in FEATURES)
        )
    )
    assert forests.ids == ["long", "short"]
    assert collect_column(scored_df, "ml_score") == [0, 1, 0, 0, 0, 1]


@pytest.mark.parametrize("bytes_in_memory", [2**20, 0])
def test_special_model_names_round_trip_after_repeated_export(
    spark, tmp_path, set_limits, bytes_in_memory
):
    set_limits(broadcastModelBytes=bytes_in_memory)
    names = [
        "plain",
        "",
        "_hidden",
        ".dot",
        "a/b c+d%20é",
        "x.isof",
        "../out",
        "[glob]*",
    ]
    files = [{"model_id": name, "file_bytes": name.encode() + b"!"} for name in names]
    for _ in range(2):
        write_model_folder(
            table(spark, "model_files", [*files, ("empty", b"")]),
            f"{tmp_path}/my models",
        )
    assert_rows_equal(
        read_model_folder(spark, f"{tmp_path}/my models"),
        [*files, {"model_id": "empty", "file_bytes": None}],
    )


def test_published_model_cannot_be_overwritten(spark, tmp_path):
    write_model(spark, str(tmp_path), "live", b"one")
    write_model(spark, str(tmp_path), "live", b"one")
    with pytest.raises(FileExistsError):
        write_model(spark, str(tmp_path), "live", b"two")


def generate_features(
    spark, num_rows, expr_template="float(xxhash64(id, {nth}) % 1000 / 1000)"
):
    return spark.range(num_rows).selectExpr(
        "id AS seq",
        *(
            f"{expr_template.format(nth=index)} AS {name}"
            for index, name in enumerate(FEATURES)
        ),
    )
