"""Test sliding-window line deduplication against a sequential scan of the corpus."""

import pytest

from authrisk.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    frame,
    sort_distinct_documents,
    generate_text,
)

FOOTER = "home\nabout\ncontact\nlegal"
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a\nb\nc\nd\ne"),
    (2, "x\nb\nc\nd\ne\ny\na\nb\nz"),
    (3, "  a\r\n\nb\n \nc\t\n\nown"),
    (4, "r\nr\nr\nr\nr"),
    (5, "a\nb"),
    (6, "a\nb\nc\n\n"),
    (9500, EDGE_CASE_ROWS[4][1].replace("\n", "\nnew\n", 1)),
    *((100 + i, f"{generate_text(i, 4)}\n{FOOTER}") for i in range(300)),
]


def expected_removals(rows, window_size):
    seen, removed_by_doc = set(), {}
    for row in sort_distinct_documents(rows):
        lines = [
            (i, line.strip(" \t\r\v\f"))
            for i, line in enumerate((row[1] or "").split("\n"))
        ]
        non_blank_lines, removed_by_doc[row] = [
            line for line in lines if line[1]
        ], set()
        for offset in range(len(non_blank_lines) - window_size + 1):
            line_numbers, content = zip(*non_blank_lines[offset : offset + window_size])
            if content in seen:
                removed_by_doc[row].update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
    for row in rows:
        lines, removed = [] if row[1] is None else row[1].split("\n"), removed_by_doc[
            row
        ]
        starts, ends = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        text = row[1] and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        ranges = [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]
        yield row[0], text, len(lines), len(removed), ranges


@pytest.mark.parametrize("window", [1, 3])
def test_removes_repeated_windows_and_merges_their_ranges(spark, window):
    assert_equal_unordered(
        dedup_lines(frame(spark, ROWS), window), expected_removals(ROWS, window)
    )


def test_line_removal_preserves_other_columns_and_drops_only_emptied_documents(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n\n"), (3, "a\nb\nc\nd"), (4, None), (5, "")]
    extras = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    expected = [
        (1, "a\nb\nc", *extras),
        (3, "d", *extras),
        (4, None, *extras),
        (5, "", *extras),
    ]
    assert_equal_unordered(remove_repeated_lines(frame(spark, rows)), expected)
