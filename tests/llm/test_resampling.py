"""Test radix sort against a comparison sort, and importance resampling against a pure-Python reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col

from authrisk.llm import radix_sort
from authrisk.llm.queries import resampled_documents
from authrisk.llm.radix_sort import with_positions
from authrisk.llm.resampling import (
    SamplingConfig,
    HashedNgrams,
    rank_by_importance,
    resample,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    assert_equal_unordered,
    frame,
    generate_text,
    read_sample_rows,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenize_words(text):
    return WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def expected_gumbel_noise(doc_id, seed):
    hash_value = int(
        hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()[:8],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def expected_ranks(rows, targets, features=HashedNgrams(), draw=SamplingConfig()):
    def hash_ngrams(text):
        words = tokenize_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, features.longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        i: math.floor(
            1000
            * math.log(
                (target_counts[i] + 1)
                * raw_total
                / ((raw_counts[i] + 1) * target_total)
            )
        )
        for i in raw_counts
    }

    scored, eligible = [], []
    for doc_id, text in rows:
        doc_buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        scored.append(
            [
                doc_id,
                len(doc_buckets),
                weight,
                weight + expected_gumbel_noise(doc_id, draw.seed),
                None,
            ]
        )
        if len(tokenize_words(text)) >= draw.least_words:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: draw.percent * len(eligible) // 100], 1):
        row[4] = rank
    return map(tuple, scored)


@pytest.mark.parametrize(
    "firsts, seconds, digit_bits",
    [
        (range(-40, 40), range(1000, 1300), 5),
        ([None, -(2**63), -1, 0, 2**63 - 1], [None, 5, 6], 20),
        ([3], [None], 12),
    ],
    ids=["digits across keys", "extremes and nulls", "all equal"],
)
def test_positions_match_comparison_sort(spark, firsts, seconds, digit_bits):
    rng = random.Random(0)
    rows = [(rng.choice(firsts), rng.choice(seconds), i % 900) for i in range(1000)]
    df = spark.createDataFrame(rows, "first long, second long, payload long")
    actual = (
        with_positions(df, [col("first"), bitwise_not("second")], digit_bits)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in actual] == list(range(1000))
    assert Counter(row[:3] for row in actual) == Counter(rows)
    expected = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1] is not None,
            -(row[1] or 0),
        ),
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]


def test_hot_key_is_split_into_small_groups_with_deterministic_tie_breaking(
    spark, monkeypatch
):
    max_group_sizes = []
    counting_pass = radix_sort._counting_pass

    def counting_pass_spy(df, digit, block):
        max_group_sizes.append(
            df.groupBy(digit, block).count().agg(F.max("count")).first()[0]
        )
        return counting_pass(df, digit, block)

    monkeypatch.setattr(radix_sort, "_counting_pass", counting_pass_spy)
    dfs = (
        spark.range(0, 20_000, 1, partitions).selectExpr(
            "id", "if(id % 10 = 0, id, 7) AS key"
        )
        for partitions in (1, 5)
    )
    first_result, second_result = (
        sorted(with_positions(df, [col("key")]).collect()) for df in dfs
    )
    assert (
        first_result == second_result
        and len(max_group_sizes) == 4
        and max(max_group_sizes) <= 20_000 / 32
    )


@pytest.mark.parametrize(
    "features, draw, targets",
    [
        (
            HashedNgrams(),
            SamplingConfig(),
            [generate_text("wanted", 500), None, "", "ÉTÉ Été x_y"] * 2,
        ),
        (
            HashedNgrams(3, 64),
            SamplingConfig(100, 0, 5),
            [generate_text("wanted", 50), "one"],
        ),
        (HashedNgrams(), SamplingConfig(50), []),
    ],
    ids=["words", "runs of three", "empty target"],
)
def test_weights_scores_and_ranks_match_reference_on_edge_cases(
    spark, features, draw, targets
):
    rows = [
        *EDGE_CASE_ROWS,
        (9100, "ÉTÉ Été,x_y\x7fA1\xa0b"),
        *((i, generate_text(i, i % 50 + 1)) for i in range(300)),
    ]
    target_df = frame(spark, list(enumerate(targets)), ("item_id", "text"))
    ranked_df = rank_by_importance(
        frame(spark, rows), target_df, features, draw, digit_bits=20
    )
    assert_equal_unordered(ranked_df, expected_ranks(rows, targets, features, draw))


def test_score_ties_are_broken_by_lowest_id(spark):
    rows = [(doc_id, "all alike") for doc_id in range(2000)]
    config = SamplingConfig(percent=77, least_words=2)
    expected = list(expected_ranks(rows, ["alike"], draw=config))
    assert len({row[3] for row in expected}) < 1800
    assert_equal_unordered(
        rank_by_importance(
            frame(spark, rows), frame(spark, [(1, "alike")]), draw=config
        ),
        expected,
    )


def test_resampling_shifts_corpus_towards_target_distribution(spark):
    rng = random.Random(0)

    def generate_topic_text(topic):
        return " ".join(rng.choices(WORDS[topic * 50 : topic * 50 + 50], k=30))

    docs_df = frame(
        spark, [(doc_id, generate_topic_text(doc_id % 4)) for doc_id in range(1000)]
    )
    sampled_df = resample(
        docs_df,
        frame(spark, [(doc_id, generate_topic_text(0)) for doc_id in range(1000)]),
    )
    topic_counts = Counter(row.doc_id % 4 for row in sampled_df.collect())
    assert (
        sampled_df.columns == docs_df.columns
        and topic_counts.total() == 100
        and topic_counts[0] >= 95
    )


def test_query_matches_reference_on_full_sample(spark, sample_dir):
    targets = [
        text for (text,) in read_sample_rows(sample_dir, "text", table="benchmark")
    ]
    expected = expected_ranks(read_sample_rows(sample_dir, "doc_id", "text"), targets)
    assert_equal_unordered(resampled_documents(spark, sample_dir), expected)
