"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from authrisk.llm import jaccard_join as join_module
from authrisk.llm.jaccard_join import jaccard_join, remove_near_duplicates
from authrisk.llm.minhash import LSHForest
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    replace_words,
    frame,
    sort_distinct_documents,
    generate_text,
    read_sample_rows,
)
from tests.running import LARGE_INPUT_OVERRIDES


def generate_rows():
    rng = random.Random(0)
    group_text = generate_text("group", 150)
    chain_text = generate_text("chain", 200)
    threshold_text = generate_text("tie", 104)
    group = [
        replace_words(
            group_text, rng.sample(range(150), rng.randrange(4)), f"g{i % 70}x"
        )
        for i in range(90)
    ]
    chain = [replace_words(chain_text, range(5, 20 * step, 10)) for step in range(10)]
    at_and_below_threshold = [
        threshold_text,
        " ".join(threshold_text.split()[:84]),
        " ".join(threshold_text.split()[21:]),
    ]
    texts = [
        *group,
        *chain,
        *at_and_below_threshold,
        *[group_text.upper()] * 150,
        "two words",
        "Two\nwords",
        "two other",
    ]
    return [
        *EDGE_CASE_ROWS,
        *enumerate(rng.sample(texts, len(texts))),
        (9500, replace_words(EDGE_CASE_ROWS[4][1], [7])),
    ]


def expected_classes(rows):
    documents = sort_distinct_documents(rows)
    shingles = {}
    for row in documents:
        words = (row[1] or "").lower().split()
        shingles[row] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
    degrees = Counter()
    clusters = {row: {row} for row in documents}
    for left, right in combinations(documents, 2):
        intersection_size = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - intersection_size
        if 5 * intersection_size >= 4 * union_size:
            degrees.update([left, right])
            if clusters[left] is not clusters[right]:
                clusters |= dict.fromkeys(
                    merged := clusters[left] | clusters[right], merged
                )
    for row in rows:
        representative = sort_distinct_documents(clusters[row])[0]
        yield row[0], representative[0], degrees[row], row == representative


@pytest.mark.parametrize(
    "block_texts, limits", [(512, {}), (16, LARGE_INPUT_OVERRIDES)]
)
def test_counts_each_similar_pair_once_regardless_of_block_size(
    spark, set_limits, sample_dir, block_texts, limits
):
    set_limits(**limits)
    rows = generate_rows() + [
        (doc_id + 20_000, text)
        for doc_id, text in read_sample_rows(sample_dir, "doc_id", "text")
    ]
    assert_equal_unordered(
        jaccard_join(frame(spark, rows), block_texts=block_texts),
        expected_classes(rows),
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture each node's tile assignments: first for its full text, then for its difference from a consensus."""
    captured, original_tiles = [], join_module._tiles
    monkeypatch.setattr(
        join_module,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[-1],
    )
    return captured


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, plans):
    template = generate_text("template", 200)
    rows = [(i, replace_words(template, [i % 200], f"own{i}x")) for i in range(3000)]
    assert_equal_unordered(
        jaccard_join(frame(spark, rows)), [(i, 0, 2999, i == 0) for i in range(3000)]
    )
    assert all(plan.isEmpty() for plan in plans)


def test_templated_pages_are_tiled_once_without_full_texts(spark, plans):
    rng = random.Random(0)
    template = generate_text("template", 300)
    rows = [
        (i, replace_words(template, rng.sample(range(300), 5), f"own{i}x"))
        for i in range(600)
    ]
    expected = list(expected_classes(rows))
    assert 50 < sum(degree > 0 for _, _, degree, _ in expected) < 550
    assert_equal_unordered(jaccard_join(frame(spark, rows), block_texts=150), expected)
    text_assignments, diff_assignments = (
        plan.selectExpr("explode(tiles)").count() for plan in plans
    )
    assert (text_assignments, diff_assignments) == (0, 600 * 4)


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text("kept", 100)
    docs_df = frame(
        spark,
        [
            (3, replace_words(text, [50])),
            (2, text),
            (2, text),
            (5, "other"),
            (7, None),
            (8, ""),
        ],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_equal_unordered(
        deduplicated_df.select("doc_id", "text"), [(2, text), (5, "other"), (7, None)]
    )


def test_lsh_search_depth_decreases_until_target_recall_is_met():
    assert LSHForest().search_depth({}) == LSHForest().search_depth({8: 10**6}) == 6
    assert LSHForest().search_depth({8: 990, 4: 10}) == 4
    assert LSHForest(target_recall=0.9).search_depth({8: 990, 4: 10}) == 8
    with pytest.raises(ValueError, match="recall"):
        LSHForest(trees=1).search_depth({})
