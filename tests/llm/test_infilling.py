"""Test the skip list against prefix sums, and fill-in-the-middle against a list-slicing reference."""

import hashlib
import random
import re
import struct

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from authrisk.llm.infilling import (
    InfillingConfig,
    Sentinels,
    between_characters,
    between_lines,
    fill_in_middle,
    restore_text,
)
from authrisk.llm.skip_list import SkipList
from tests.llm.corpus import EDGE_CASE_ROWS, assert_equal_unordered, frame
from tests.running import get_executed_plan

TEXT_FRAGMENTS = [
    "word",
    "Z",
    " ",
    "\n",
    "é",
    "😀",
    "<",
    ">",
    "<P",
    "S>",
    "M",
    "7",
    "@",
    "[",
    "`",
    "{",
    "\0",
    "Ł",
]
LONG_SENTINELS = Sentinels("<|prefix→", "[suffix]", "«")


def generate_rows():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    return [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, *["a <P> b", "<S>", "x<M>", "a « b"] * 5]),
    ]


def expected_example(doc_id, text, pattern, config):
    text, sentinels = text or "", config.sentinels
    units = re.findall(pattern, text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    split_hash_a, split_hash_b, sample_hash, form_hash = struct.unpack_from(
        ">4I", digest
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels.all())
        or sample_hash % 100 >= config.rearranged_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(
        [split_hash_a % (len(units) + 1), split_hash_b % (len(units) + 1)]
    )
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if form_hash % 100 < config.spm_percent:
        form = "spm"
        context = sentinels.suffix + suffix + sentinels.prefix + prefix
    else:
        form = "psm"
        context = sentinels.prefix + prefix + sentinels.suffix + suffix
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + sentinels.middle + middle,
        text,
    )


@given(st.lists(st.integers(1, 10**9), max_size=300))
def test_skip_list_offsets_match_prefix_sums(widths):
    offsets = SkipList(np.array(widths, np.int64)).offsets(np.arange(len(widths) + 1))
    assert offsets.tolist() == [sum(widths[:rank]) for rank in range(len(widths) + 1)]


def test_skip_list_upper_levels_are_sparse_and_span_all_units_and_code_points():
    widths = np.random.default_rng(0).integers(1, 12, 200_000)
    skip_list = SkipList(widths)
    assert 5 <= len(skip_list.lanes) <= 10 and len(skip_list.lanes[-1].unit_widths) == 1
    assert (
        sum(len(level.unit_widths) for level in skip_list.lanes[1:]) < len(widths) / 6
    )
    assert {
        (level.unit_widths.sum(), level.point_widths.sum()) for level in skip_list.lanes
    } == {(200_001, widths.sum())}
    assert np.array_equal(skip_list.offsets(np.arange(1, 200_001)), np.cumsum(widths))


@pytest.mark.parametrize(
    "pattern, infilling",
    [
        (r"[A-Za-z]+|[^A-Za-z]", InfillingConfig()),
        (r"(?s).", InfillingConfig(7, 100, 50, between_characters, LONG_SENTINELS)),
        (r"[^\n]*\n|[^\n]+", InfillingConfig(2, 50, 100, between_lines)),
    ],
    ids=["tokens", "characters", "lines"],
)
def test_texts_split_at_expected_boundaries_and_round_trip(spark, pattern, infilling):
    rows = generate_rows()
    result_df = fill_in_middle(frame(spark, rows), infilling)
    result_df = result_df.withColumn(
        "restored", restore_text(col("text"), col("form"), infilling.sentinels)
    )
    assert_equal_unordered(
        result_df, (expected_example(*row, pattern, infilling) for row in rows)
    )


def test_input_with_only_null_or_empty_texts_stays_plain(spark):
    result_df = fill_in_middle(frame(spark, [(1, None), (2, "")], partitions=1))
    assert_equal_unordered(
        result_df, [(doc_id, 0, "plain", None, None, "") for doc_id in (1, 2)]
    )


def test_plan_has_one_python_udf_call_and_no_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        fill_in_middle(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and plan.count("find_cuts(") == 1


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("", "b", "c"), ("ab", "bc", "d"), ("|P|", "<S>", "<M>")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
