"""Helpers for building small test corpora with edge-case rows. All text defined here is synthetic."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "doc row count score size high low node words start end offset prediction covered kept target _salt".split()

WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ko", "mi", "tu", "re", "sa", "lo", "ne", "vé"], repeat=4
    )
]


def generate_text(seed, num_words, line_words=None):
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=num_words)
    step = line_words or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_words(text, positions, prefix="edit"):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


# Null, empty, blank and very long texts, null and extreme ids, duplicate rows, and one id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n"),
    (9004, "?! ... 42"),
    (9005, generate_text("long", 120_000, line_words=12)),
    (9006, "Ünï😀code İ ß\r\nsecond\vline\n"),
    *[(9007, generate_text("repeated", 60, line_words=10))] * 2,
    (9008, generate_text("one text", 40)),
    (9008, generate_text("another", 40)),
    (None, generate_text("no id", 60, line_words=10)),
    (9009, generate_text("no id", 60, line_words=10)),
    (-(2**63), "first"),
    (2**63 - 1, "first"),
]


def frame(spark, rows, column_names=("doc_id", "text"), partitions=3):
    """Create a DataFrame from tuples, with a bigint id, string columns and all `CONFLICTING_COLUMN_NAMES`."""
    dtypes = dict.fromkeys(column_names, pa.string()) | {column_names[0]: pa.int64()}
    columns = {
        name: pa.array([row[i] for row in rows], dtypes[name])
        for i, name in enumerate(column_names)
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def read_sample_rows(input_dir, *columns, table="documents"):
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_distinct_documents(rows):
    """Return the distinct documents sorted by id, nulls first."""
    return sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))


def assert_equal_unordered(actual_df, expected):
    rows = (tuple(row.values()) for row in actual_df.toArrow().to_pylist())
    assert sorted(map(repr, rows)) == sorted(map(repr, expected))
