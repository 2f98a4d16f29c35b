"""Test source mixing targets against a reference allocation, and the schedule's block sizes and balance."""

import random
import re
from collections import Counter

import pytest

from authrisk.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from authrisk.runtime import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, frame, generate_text
from tests.running import configured

COLUMNS = ("doc_id", "text", "source")
RECIPE = MixConfig(block_words=100)


def generate_rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "Books", "émail", "code", None], [40, 20, 20, 15, 5], k=500
    )
    rows = [
        (i, generate_text(i, rng.randrange(1, 400)), source)
        for i, source in enumerate(sources)
    ]
    return [
        *rows,
        *((*row, "web") for row in EDGE_CASE_ROWS),
        (600, "tiny source", "zine"),
        (601, None, "mute"),
    ]


def count_words(text):
    return len((text or "").encode().split())


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def build_source_mix(spark, num_partitions):
    docs_df = frame(spark, generate_rows(), COLUMNS, num_partitions)
    return mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), RECIPE)


@pytest.fixture(scope="module")
def mix(spark):
    return build_source_mix(spark, 3)


def test_sources_meet_word_targets_and_repeat_documents_evenly(mix):
    rows = generate_rows()
    usage = mix.usage().collect()
    sizes, targets = expected_targets(rows)
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], count_words(row[1])) for row in rows
    )
    assert targets["zine"] == 6 and targets["mute"] == 0
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=0.5
        )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_blocks_have_equal_size_and_every_schedule_prefix_is_balanced(mix):
    slot_sizes = Counter()
    for segment in sorted(
        mix.pieces.collect(), key=lambda segment: (segment.slot, segment.place)
    ):
        assert segment.place == slot_sizes[segment.slot, segment.origin.source]
        slot_sizes[segment.slot, segment.origin.source] += segment.end - segment.start
    block_counts = Counter(source for _, source in slot_sizes)
    running_counts = Counter()
    assert len({slot for slot, _ in slot_sizes}) == len(slot_sizes)
    assert sum(
        num_words != RECIPE.block_words for num_words in slot_sizes.values()
    ) <= len(block_counts)
    for _, source in slot_sizes:
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source]
                - running_counts.total() * block_counts[source] / len(slot_sizes)
            )
            < 6
        )


def test_output_word_counts_match_reported_usage(spark, mix):
    rows = mix.texts(frame(spark, generate_rows(), COLUMNS)).collect()
    assert all(count_words(row.text) == row.taken for row in rows)
    assert sum(row.taken for row in rows) == sum(
        row.taken for row in mix.usage().collect()
    )


def test_texts_are_shuffled_only_once(spark, mix, capsys):
    docs_df = materialize_to_parquet(frame(spark, generate_rows(), COLUMNS))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mix.texts(docs_df).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "valueSet#" in columns for columns in exchange_inputs)
        == 1
    )


def test_mix_is_deterministic_across_partition_counts_and_without_broadcasts(
    spark, mix, set_limits
):
    set_limits(smallInputBytes=0)
    assert Counter(build_source_mix(spark, 7).pieces.drop("row").collect()) == Counter(
        mix.pieces.drop("row").collect()
    )


def test_unweighted_sources_are_excluded_and_others_reach_epoch_cap(spark):
    docs_df = frame(
        spark,
        [(1, "a b", "wanted"), (2, generate_text(0, 50), "unlisted"), (3, "c", "zero")],
        COLUMNS,
    )
    weights_df = spark.sql(
        "FROM VALUES ('wanted', 0.5), ('zero', 0), ('absent', 9) AS weights(source, weight)"
    )
    assert dict(
        mix_sources(docs_df, weights_df).usage().select("doc_id", "taken").collect()
    ) == {1: 6, 2: 0, 3: 0}


def test_slot_assignment_follows_van_der_corput_sequence(spark):
    rows = [row for row in generate_rows() if row[2] is not None]
    _, targets = expected_targets(rows)
    block_sources = [
        source
        for source in sorted(targets)
        for _ in range(-(-round(targets[source]) // RECIPE.block_words))
    ]
    num_slots = 2 ** (len(block_sources) - 1).bit_length()
    expected = {}
    for slot in range(num_slots):
        point = sum(
            int(digit) / 2 ** (i + 1) for i, digit in enumerate(reversed(f"{slot:b}"))
        )
        if point * num_slots < len(block_sources):
            expected[slot] = block_sources[int(point * num_slots)]

    docs_df = frame(spark, rows, COLUMNS)
    segments_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), RECIPE
    ).pieces
    assert sorted(
        map(tuple, segments_df.select("slot", "origin.source").distinct().collect())
    ) == sorted(expected.items())
