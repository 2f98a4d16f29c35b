"""Test decontamination with injected benchmark items, and alignment against a reference Smith-Waterman."""

import random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from authrisk.llm import decontamination
from authrisk.llm.alignment import Aligner
from authrisk.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from authrisk.llm.seeding import SeedConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    assert_equal_unordered,
    replace_words,
    frame,
    generate_text,
)
from tests.running import LARGE_INPUT_OVERRIDES

TEMPLATE = "which of the following is true"
ITEMS = {i: f"{TEMPLATE} {generate_text(f'item {i}', 34)}" for i in range(20)} | {
    20: generate_text("short item", 6)
}
BENCHMARK = [
    *ITEMS.items(),
    (0, ITEMS[0]),
    (21, None),
    (22, ""),
    (23, "first"),
    (None, generate_text("unnamed", 30)),
]


def smith_waterman(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def around(text, seed=0):
    return f"{generate_text(f'before {seed}', 100)} {text} {generate_text(f'after {seed}', 300)}"


@pytest.fixture
def watched(monkeypatch):
    """Capture the distinct passages and the candidate pairs for alignment in each search."""
    searches = []
    original_candidates = decontamination._candidates

    def capture_candidates(passages_df, keys_df):
        searches.append((passages_df, original_candidates(passages_df, keys_df)))
        return searches[-1][1]

    monkeypatch.setattr(decontamination, "_candidates", capture_candidates)
    return searches


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), max_size=12),
            st.lists(st.integers(0, 3), max_size=25),
        )
    )
)
@example(
    [
        ([1] * 12, [1] * 12),
        ([2] * 12, [3]),
        ([], [0]),
        ([0], []),
        ([1, 2], [0] * 20_000 + [1, 2]),
        ([3], [3]),
    ]
)
def test_alignment_returns_optimal_score_and_span_for_each_pair(pairs):
    items, passages = (
        pa.array([pair[side] for pair in pairs], pa.list_(pa.int32()))
        for side in (0, 1)
    )
    for (item, passage), alignment in zip(
        pairs, Aligner().align(items, passages).to_pylist(), strict=True
    ):
        span = passage[alignment["start"] : alignment["end"]]
        assert (
            alignment["score"]
            == smith_waterman(item, passage)
            == smith_waterman(item, span)
        )


@pytest.mark.parametrize("limits", [{}, LARGE_INPUT_OVERRIDES])
def test_flags_edited_and_widely_copied_items_but_not_clean_texts(
    spark, set_limits, limits
):
    set_limits(**limits)
    words = ITEMS[3].split()
    copies = {
        0: ITEMS[0],
        1: ITEMS[1].upper().replace(" ", ",\n"),
        2: replace_words(ITEMS[2], range(3, 40, 4)),
        3: " ".join(
            [*words[:12], "three", "more", "words", *words[12:25], *words[28:]]
        ),
        4: " ".join(ITEMS[4].split()[20:34]),
        20: ITEMS[20],
        None: generate_text("unnamed", 30),
    }
    contaminated = {
        i: (item_id, around(copy)) for i, (item_id, copy) in enumerate(copies.items())
    }
    contaminated |= {
        100 + i: (5, around(replace_words(ITEMS[5], range(0, 40, 7)), i % 3))
        for i in range(200)
    }
    contaminated[50] = 6, f"{EDGE_CASE_ROWS[4][1]} {ITEMS[6]}"
    other_rows = [
        *EDGE_CASE_ROWS,
        (60, around(TEMPLATE)),
        (61, around(" ".join(ITEMS[7].split()[10:19]))),
    ]
    rows = other_rows + [(doc_id, text) for doc_id, (_, text) in contaminated.items()]
    contaminated |= {
        doc_id: (23, text) for doc_id, text in EDGE_CASE_ROWS if text == "first"
    }

    def build_expected_row(doc_id):
        if doc_id not in contaminated:
            return doc_id, False, 0, 0.0, None
        item_id, text = contaminated[doc_id]
        item = dict(BENCHMARK)[item_id].split()
        passage = text.lower().replace(",", "").split()[-500:]
        return doc_id, True, 1, smith_waterman(item, passage) / (2 * len(item)), item_id

    result_df = flag_contaminated(
        frame(spark, rows), frame(spark, BENCHMARK, ("item_id", "text"))
    )
    assert_equal_unordered(
        result_df.drop("start_word", "end_word"),
        (build_expected_row(doc_id) for doc_id, _ in rows),
    )
    assert result_df.where("doc_id = 0").select("start_word", "end_word").first() == (
        100,
        140,
    )


@pytest.mark.parametrize(
    "benchmark, kept", [(BENCHMARK, [2, 3]), ([], [1, 1, None, 2, 3])]
)
def test_only_contaminated_rows_are_removed(spark, benchmark, kept):
    docs_df = frame(
        spark,
        [
            (1, ITEMS[1]),
            (1, ITEMS[1]),
            (None, around(ITEMS[2])),
            (2, around("")),
            (3, None),
        ],
    )
    clean_df = remove_contaminated(
        docs_df, frame(spark, benchmark, ("item_id", "text"))
    )
    assert clean_df.columns == docs_df.columns
    assert_equal_unordered(clean_df.select("doc_id"), zip(kept))


def test_flags_thousands_of_copies_with_no_matching_five_gram(spark):
    edited_item = replace_words(ITEMS[2], range(3, 40, 4))
    # Half of the passages are distinct. The rest repeat one passage at several offsets.
    rows = [(i, around(edited_item, i)) for i in range(1000)]
    rows += [(1000 + i, "pad " * (i % 5) + around(edited_item)) for i in range(1000)]
    result_df = flag_contaminated(
        frame(spark, rows), frame(spark, [(2, ITEMS[2])], ("item_id", "text"))
    )
    starts = {doc_id: text.split().index("which") for doc_id, text in rows}
    assert result_df.where("contaminated").count() == len(rows)
    assert_equal_unordered(
        result_df,
        (
            (doc_id, True, 1, 51 / 80, 2, start, start + 39)
            for doc_id, start in starts.items()
        ),
    )


@pytest.mark.parametrize("sharing, limits", [(11, {}), (300, LARGE_INPUT_OVERRIDES)])
def test_shared_passage_matches_every_item_containing_it(
    spark, set_limits, sharing, limits
):
    set_limits(**limits)
    passage = generate_text("reading passage", 100)
    items = [
        (i, f"{passage} {TEMPLATE} {generate_text(f'question {i}', 4)}")
        for i in range(sharing)
    ]
    texts = [passage, replace_words(passage, range(3, 100, 4)), items[7][1], TEMPLATE]
    docs_df = frame(spark, list(enumerate(map(around, texts))))
    expected = [
        (0, True, sharing, 200 / 220, 0, 100, 200),
        (1, True, sharing, 126 / 220, 0, 100, 199),
        (2, True, sharing, 1.0, 7, 100, 210),
        (3, False, 0, 0.0, None, None, None),
    ]
    assert_equal_unordered(
        flag_contaminated(docs_df, frame(spark, items, ("item_id", "text"))), expected
    )


def test_short_items_require_full_contiguous_match(spark):
    items = {
        size: " ".join(f"short{size}word{i}" for i in range(size))
        for size in range(1, 5)
    }
    rows, expected = [], []
    for size, item in items.items():
        rows += [
            (size, item),
            (10 + size, around(item)),
            (20 + size, around(replace_words(item, [size - 1]))),
        ]
        expected += [
            (size, size, 0, size),
            (10 + size, size, 100, 100 + size),
            (20 + size, None, None, None),
        ]
    result_df = flag_contaminated(
        frame(spark, rows),
        frame(spark, [*items.items(), (5, "?!")], ("item_id", "text")),
    )
    assert_equal_unordered(
        result_df.select("doc_id", "item_id", "start_word", "end_word"), expected
    )


def test_unspaced_scripts_are_compared_character_by_character(spark):
    # Synthetic test questions.
    items = [
        "小明有三个苹果他吃掉一个以后还剩下几个呢",
        "このコーヒーはいくらですか",
        "แมวตัวนี้ชื่ออะไร",
    ]
    texts = [
        f"请回答{items[0]}谢谢",
        f"では{items[1]}と聞く",
        f"ถามว่า{items[2]}ครับ",
        items[0].replace("三", "五"),
        "小明有一本书",
    ]
    result_df = flag_contaminated(
        frame(spark, [*enumerate(texts)]),
        frame(spark, [*enumerate(items)], ("item_id", "text")),
    )
    expected = [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0), (3, 0, 37 / 40), (4, None, 0.0)]
    assert_equal_unordered(
        result_df.select("doc_id", "item_id", "similarity"), expected
    )


def test_common_short_items_match_only_whole_lines(spark):
    items = [(1, "the"), (2, "on the other hand")]
    rows = [(i, around("on the other hand", i)) for i in range(40)]
    rows += [
        (100, "The."),
        (101, around("\nOn the other hand,\n")),
        (102, around("\non the other\nhand\n")),
    ]
    result_df = flag_contaminated(
        frame(spark, rows), frame(spark, items, ("item_id", "text"))
    )
    assert_equal_unordered(
        result_df.where("contaminated").select("doc_id", "item_id", "start_word"),
        [(100, 1, 0), (101, 2, 100)],
    )


def test_boilerplate_is_not_flagged_and_candidate_pairs_stay_bounded(spark, watched):
    instruction = generate_text("instruction", 15)
    passage = generate_text("reading passage", 100)
    questions = [generate_text(f"question {i}", 60) for i in range(500)]
    items = [(i, f"{instruction} {question}") for i, question in enumerate(questions)]
    items += [(1000 + i, f"{generate_text(i, 60)} {passage}") for i in range(500)]
    fragment = " ".join(passage.split()[40:48])
    question_words = questions[7].split()
    rows = [(i, around(instruction if i % 10 else fragment, i)) for i in range(2000)]
    rows += [
        (-size, around(" ".join([instruction, *question_words[:size]])))
        for size in (3, 12, 13)
    ]
    result_df = flag_contaminated(
        frame(spark, rows), frame(spark, items, ("item_id", "text"))
    )
    assert_equal_unordered(
        result_df.where("contaminated"), [(-13, True, 1, 28 / 75, 7, 100, 128)]
    )
    ((_, pairs_df),) = watched
    # Each fragment is paired with its passage once. A few instructions happen to precede the first word of a question.
    assert 200 + 3 <= pairs_df.count() < 400


def test_long_item_is_fully_aligned_without_widening_other_passages(spark, watched):
    long_item = generate_text("book", 4000)
    # Inserting three words for every two makes the copy nearly as long as the gap penalties allow.
    words = ITEMS[1].split()
    gapped_copy = " ".join(
        [*words[:3], *(f"x y z {words[i]} {words[i + 1]}" for i in range(3, 39, 2))]
    )
    rows = [
        (1, replace_words(long_item, range(5, 4000, 10))),
        (
            2,
            f"{generate_text('long', 5000)} {gapped_copy} {generate_text('more', 5000)}",
        ),
    ]
    benchmark_df = frame(spark, [(1, long_item), (2, ITEMS[1])], ("item_id", "text"))
    result_df = flag_contaminated(
        frame(spark, rows), benchmark_df, aligner=Aligner(enough_words=12)
    )
    assert_equal_unordered(
        result_df,
        [(1, True, 1, 0.85, 1, 0, 4000), (2, True, 1, 24 / 80, 2, 5000, 5093)],
    )
    ((passages_df, _),) = watched
    assert sorted(len(row.words) < 300 for row in passages_df.collect()) == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    "seeding",
    [SeedConfig(), SeedConfig(most_passages=0)],
    ids=["rare seeds", "every seed common"],
)
def test_recall_against_all_pairs_alignment(spark, seeding, record_property):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 2001)]

    def sample_words(count):
        return rng.choices(WORDS[:2000], weights, k=count)

    def apply_random_edits(words, edit_rate):
        for word in words:
            yield from (
                rng.choice([[], sample_words(1), [word, *sample_words(1)]])
                if rng.random() < edit_rate
                else [word]
            )

    items = [sample_words(rng.randrange(8, 50)) for _ in range(25)]
    texts = [
        [
            *sample_words(15),
            *apply_random_edits(rng.choice(items), rng.random() * 0.6),
            *sample_words(15),
        ]
        for _ in range(250)
    ]
    expected = set()
    for item_id, item in enumerate(items):
        scores = (
            (doc_id, smith_waterman(item, text)) for doc_id, text in enumerate(texts)
        )
        expected |= {
            (doc_id, item_id, score)
            for doc_id, score in scores
            if score >= min(max(len(item), 16), 26)
        }

    doc_rows, benchmark_rows = (
        [*enumerate(map(" ".join, word_lists))] for word_lists in (texts, items)
    )
    leaks_df = find_leaks(
        frame(spark, doc_rows),
        frame(spark, benchmark_rows, ("item_id", "text")),
        seeding,
    )
    actual = {
        tuple(row) for row in leaks_df.select("doc.id", "item_id", "score").collect()
    }
    record_property("recall", f"{len(actual)} of {len(expected)}")
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 150
