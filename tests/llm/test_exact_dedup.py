"""Test exact deduplication against a reference implementation that groups by full text."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from authrisk.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    frame,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, "hot" if i % 2 else generate_text(i % 50, 3)) for i in range(700)),
    (800, "HOT"),
]


def expected_groups(rows, select_id, normalise=str):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if normalise(other_text or "") == normalise(text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), keep_id == doc_id, hashlib.sha256(
            normalise(text or "").encode()
        ).digest()


@pytest.mark.parametrize(
    "keep, best, rounds", [("smallest", min, 1), ("largest", max, 3)]
)
def test_keeps_preferred_id_per_text_at_any_tree_aggregation_depth(
    spark, keep, best, rounds
):
    rows = [*ROWS, (None, "only under a null id")]
    assert_equal_unordered(
        find_exact_duplicates(frame(spark, rows, partitions=11), keep, rounds=rounds),
        expected_groups(rows, best),
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    rows = ROWS[len(EDGE_CASE_ROWS) :]
    result_df = find_exact_duplicates(
        frame(spark, rows), normalise=lower, digest=lambda _: lit(b"always the same")
    )
    assert_equal_unordered(
        result_df.drop("digest"),
        (row[:-1] for row in expected_groups(rows, min, str.lower)),
    )


def test_text_comparison_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    with pytest.raises(ValueError, match="1 groups hold different texts"):
        find_exact_duplicates(
            frame(spark, [(1, "ab"), (2, "cd")]),
            digest=lambda _: lit(b"always the same"),
        )
