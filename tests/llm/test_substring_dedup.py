"""Test hash-based substring deduplication against a sequential reference and on passages embedded in lines."""

import random
import re

import pyarrow as pa
import pytest

from authrisk.llm import substring_dedup
from authrisk.llm.substring_dedup import (
    LINE_SEPARATOR,
    PARAGRAPH_SEPARATOR,
    UnitSplitter,
    dedup_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    frame,
    sort_distinct_documents,
    generate_text,
)


def expected_removals(rows, separator):
    seen, removed = set(), {}
    for row in sort_distinct_documents(rows):
        text, spans, prev_is_duplicate = (
            row[1] or "",
            removed.setdefault(row, []),
            False,
        )
        boundaries = [
            0,
            *(match.end() for match in re.finditer(separator, text)),
            len(text),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if content := tuple(text[start:end].lower().split()):
                if content in seen:
                    spans.append(
                        {
                            "start": (
                                spans.pop()["start"] if prev_is_duplicate else start
                            ),
                            "end": end,
                        }
                    )
                prev_is_duplicate = content in seen
                seen.add(content)
    for row in rows:
        removed_offsets = {
            i for span in removed[row] for i in range(span["start"], span["end"])
        }
        yield row[0], row[1] and "".join(
            c for i, c in enumerate(row[1]) if i not in removed_offsets
        ), len(removed_offsets), removed[row]


@pytest.mark.parametrize("separator", [LINE_SEPARATOR, PARAGRAPH_SEPARATOR])
def test_keeps_first_occurrence_of_each_unit_ignoring_case_and_whitespace(
    spark, separator
):
    rng = random.Random(1)
    lines = [
        "Share this!",
        "  share   THIS!\r",
        "share this",
        "😀 été 1",
        "",
        " ",
        "--",
    ] * 5
    lines += [generate_text(seed, 3) for seed in range(150)]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "\n".join([*rng.choices(lines, k=3), "", lines[0]]))
            for doc_id in range(200)
        ),
    ]
    deduped_df = dedup_substrings(
        frame(spark, rows), UnitSplitter(separator, most_words=None), least_words=1
    )
    assert_equal_unordered(deduped_df, expected_removals(rows, separator))


@pytest.mark.parametrize(
    "run_units, contenders", [(2**20, [None]), (2000, [1001, None])]
)
def test_line_shared_by_all_documents_is_ranked_once_per_run(
    monkeypatch, run_units, contenders
):
    monkeypatch.setattr(substring_dedup, "_RUN_UNITS", run_units)
    ids = [*range(3000, -3, -1), None, None]
    texts = pa.table(
        {
            "doc": [{"id": doc_id, "version": 7} for doc_id in ids],
            "text": ["Share this!"] * len(ids),
        }
    )
    units = pa.Table.from_batches(
        substring_dedup._dedup_units_in_partition(texts.to_batches(100), UnitSplitter())
    ).to_pylist()
    assert [unit["doc"]["id"] for unit in units] == ids[:-1]
    assert [
        unit["doc"]["id"] for unit in units if unit["high"] is not None
    ] == contenders


def test_detects_duplicate_passages_over_fifty_words_within_lines(spark):
    def embed_passage(doc_id):
        return f"{generate_text(f'before {doc_id}', doc_id % 37 + 1)} {generate_text(doc_id // 3, 51)} {generate_text(f'after {doc_id}', 30)}"

    passage_docs = {doc_id: embed_passage(doc_id) for doc_id in range(300)}
    header = "A short shared line.\n"
    clean_docs = {
        1000 + i: f"A short shared phrase, {generate_text(f'own {i}', 200, 25)}"
        for i in range(50)
    }
    header_docs = {
        2000 + i: f"{header}{generate_text(f'clean {i}', 200, 25)}" for i in range(50)
    }
    texts = passage_docs | clean_docs | header_docs
    for row in dedup_substrings(frame(spark, list(texts.items()))).collect():
        if row.doc_id > 2000:
            assert (row.text, row.removed) == (
                header_docs[row.doc_id].removeprefix(header),
                [(0, len(header))],
            )
        elif row.doc_id not in passage_docs or row.doc_id % 3 == 0:
            assert (row.text, row.removed) == (texts[row.doc_id], [])
        else:
            ((start, end),), original = row.removed, passage_docs[row.doc_id]
            assert (
                original[start:end].strip() in generate_text(row.doc_id // 3, 51)
                and len(original[start:end].split()) >= 20
            )
            assert row.text == original[:start] + original[end:]


def test_removes_duplicate_lines_of_any_length_by_default(spark):
    rng = random.Random(2)
    lines = [generate_text(f"line {size}", size) for size in range(1, 41)]
    rows = [
        (i, f"{rng.choice(lines)}\n{generate_text(i, 30)}\n{rng.choice(lines)}")
        for i in range(150)
    ]
    rows += [(200 + i, "\n".join(rng.choices(lines, k=1 + i % 4))) for i in range(150)]
    rows += [*rows[::7], (400, "\n".join(lines[:3])), (401, "\n".join(lines[:3]))]
    assert_equal_unordered(
        dedup_substrings(frame(spark, rows)), expected_removals(rows, LINE_SEPARATOR)
    )


def test_short_line_contained_in_longer_line_is_not_a_duplicate(spark):
    words = generate_text("long line", 60).split()
    substrings = {
        " ".join(words[start:end]) for end in range(20) for start in range(end)
    }
    for long_line_id in (-1, len(substrings)):
        rows = [(long_line_id, " ".join(words)), *enumerate(sorted(substrings))]
        assert_equal_unordered(
            dedup_substrings(frame(spark, rows)), ((*row, 0, []) for row in rows)
        )


def test_retained_lines_are_unchanged_and_punctuation_is_significant(spark):
    long_line = generate_text("long line", 60)
    cases = [
        ("Share this\n-5 degrees today", "-5 degrees today"),
        ("- Share this\n$100 is due", "$100 is due"),
        (
            "int main() {\n\treturn 0;\n}\n#include <x>\n",
            "int main() {\n}\n#include <x>\n",
        ),
        ("x = a - b", "x = a - b"),
        (
            '"Quoted"\r\n\r\nSHARE THIS\r\n\r\n  * indented',
            '"Quoted"\r\n\r\n\r\n  * indented',
        ),
    ]
    # Each of these lines shares a prefix with an earlier line and follows a duplicate of that line.
    prefixed_lines = (
        f"{' '.join(long_line.split()[:size])} {generate_text(size, 30)}"
        for size in range(1, 16)
    )
    cases += [(f"{long_line}\n{line}", line) for line in prefixed_lines]
    rows = [(-1, f"Share this\n- Share this\nreturn 0;\nx = a + b\n{long_line}")]
    deduped_df = dedup_substrings(
        frame(spark, rows + [(i, text) for i, (text, _) in enumerate(cases)])
    )
    assert_equal_unordered(
        deduped_df.select("doc_id", "text"),
        rows + [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_removing_passage_at_line_boundary_preserves_indentation_and_line_ending(spark):
    passage = generate_text("passage", 80)
    rows = [
        (1, passage),
        (2, f"first\n  {passage} own end\nlast"),
        (3, f"own start {passage}\r\n+ next"),
    ]
    _, prefix_removed, suffix_removed = (
        row.text for row in sorted(dedup_substrings(frame(spark, rows)).collect())
    )
    assert re.fullmatch(r"first\n  (\w+ ){0,15}own end\nlast", prefix_removed)
    assert re.fullmatch(r"own start (\w+ ){0,15}\r\n\+ next", suffix_removed)
