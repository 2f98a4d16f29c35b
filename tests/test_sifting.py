"""The Bloom filter split preserves all rows and stays selective as the key count grows."""

import pytest

from authrisk.operators.skew import split_by_bloom_filter


@pytest.mark.parametrize(
    "keys, most_words, most_others",
    [(1000, 2**22, 0), (3_000_000, 2**22, 0.02), (1000, 1, 1)],
)
def test_split_is_complete_and_disjoint_with_no_false_negatives(
    spark, set_limits, keys, most_words, most_others
):
    set_limits(filterWords=most_words)
    df = spark.range(-100_000, 1000)
    keys_df = spark.range(keys).selectExpr("int(id) AS id")
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in split_by_bloom_filter(df, keys_df, "id")
    )
    assert (
        len(candidate_ids) + len(unmatched_ids)
        == len(candidate_ids | unmatched_ids)
        == 101_000
    )
    assert (
        candidate_ids >= set(range(1000))
        and len(candidate_ids) - 1000 <= most_others * 100_000
    )
