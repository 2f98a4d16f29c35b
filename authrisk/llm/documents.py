"""Helpers for building document keys and applying operator results to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from authrisk.operators.skew import split_by_bloom_filter

# Schema of `doc`, the join and sort key for documents. Struct comparison treats null fields as equal.
DOC_KEY_DDL = "doc struct<id: long, version: long>"


def sanitised_text() -> Column:
    """Return the `text` column with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def keyed(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each row's `doc` key, its `sanitised_text` and any `extra_cols`."""
    text = sanitised_text()
    doc_key = struct(
        col("doc_id").cast("long").alias("id"), xxhash64(text).alias("version")
    )
    return docs.select(doc_key.alias("doc"), text.alias("text"), *extra_cols)


def doc_id() -> Column:
    """Extract the original `doc_id` from the `doc` key."""
    return col("doc.id").alias("doc_id")


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialized `excluded_keys` table on the `doc` key.

    A Bloom filter lets most retained rows skip the shuffle.
    """
    candidate_rows, passthrough_rows = split_by_bloom_filter(
        pack_rows(docs), excluded_keys, "doc"
    )
    return passthrough_rows.union(
        candidate_rows.join(excluded_keys, "doc", "left_anti")
    ).select("row.*")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the `doc` key and all input columns packed in a `row` struct, avoiding clashes with operator columns."""
    return keyed(docs, struct("*").alias("row")).drop("text")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. The optimiser would otherwise inline it into every lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def crc_fold(num_folds: int) -> Column:
    """Assign each document a fold: the CRC-32 of its decimal id string, modulo `num_folds`. Null ids go to fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(0))
