"""Corpus-wide deduplication of repeated line sequences, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from authrisk.llm.documents import bind, doc_id, keyed, pack_rows
from authrisk.operators.skew import salted_join, split_by_bloom_filter
from authrisk.runtime import materialize_to_parquet

WINDOW_LINES = 3

_WHITESPACE = " \t\r\v\f"
_DIGEST_COLUMNS = ("high", "low")


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_lines`, `n_removed` and `removed` line ranges.

    Texts are split on line feeds. Each sliding window of `window_size` trimmed, non-blank lines is hashed to 128 bits.
    Among identical windows, the first occurrence is the one with the lowest `doc_id`, then the lowest line number.
    Lines covered by any later occurrence are removed, even within the same document, along with the blank lines
    inside it. Ranges are zero-based, exclude their `end`, and are merged when overlapping or adjacent.

    Texts shorter than one window are unchanged; null texts stay null and have no lines. Duplicate rows count as one
    occurrence and all get the same result.
    """
    flagged_df = _with_duplicate_line_numbers(
        docs.select("doc_id", "text"), window_size
    )
    lines = split("row.text", "\n")
    return flagged_df.select(
        doc_id(),
        _remaining_text().alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        array_size("covered").cast("long").alias("n_removed"),
        _collapse_to_ranges(col("covered")).alias("removed"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Return `docs` with `text` deduplicated as in `dedup_lines`, dropping documents that become blank as a result."""
    deduped_df = _with_duplicate_line_numbers(docs, window_size).withColumn(
        "row", col("row").withField("text", _remaining_text())
    )
    became_blank = (array_size("covered") > 0) & (
        btrim("row.text", lit(f"{_WHITESPACE}\n")) == ""
    )
    return deduped_df.where(~became_blank).select("row.*")


def _with_duplicate_line_numbers(docs: DataFrame, window_size: int) -> DataFrame:
    """Return packed rows with a `covered` column holding the sorted line numbers of duplicate windows.

    A Bloom filter lets documents without duplicate lines bypass the join, so their texts are not shuffled.
    """
    windows = materialize_to_parquet(
        keyed(docs).select("doc", inline(_hash_line_windows(col("text"), window_size)))
    )
    position = struct("doc", "first_line")
    groups = windows.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    duplicate_groups = materialize_to_parquet(groups.where("count > 1"))
    duplicate_lines = materialize_to_parquet(
        salted_join(
            windows,
            duplicate_groups,
            _DIGEST_COLUMNS,
            by=xxhash64(position),
            sizes=duplicate_groups,
        )
        .where(position != col("earliest"))
        .select("doc", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("doc")
        .agg(sort_array(collect_set("line")).alias("covered"))
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        pack_rows(docs), duplicate_lines, "doc"
    )
    flagged_df = candidates_df.join(duplicate_lines, "doc", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return flagged_df.withColumn("covered", coalesce("covered", array()))


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return the digest, `first_line` and `last_line` of each sliding window of non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digest_cols = (
            xxhash64(lit(name), line).alias(name) for name in _DIGEST_COLUMNS
        )
        return when(line != "", struct(*digest_cols, line_number.alias("number")))

    def hash_window(lines: Column, start: Column) -> Column:
        window = [lines[start + i] for i in range(window_size)]
        digest_cols = (
            xxhash64(*(line[name] for line in window)).alias(name)
            for name in _DIGEST_COLUMNS
        )
        return struct(
            *digest_cols,
            window[0].number.alias("first_line"),
            window[-1].number.alias("last_line"),
        )

    def build_windows(lines: Column) -> Column:
        starts = when(
            size(lines) >= window_size, sequence(lit(0), size(lines) - window_size)
        )
        return transform(starts, lambda start: hash_window(lines, start))

    trimmed = transform(split(text, "\n"), lambda line: trim(line, lit(_WHITESPACE)))
    return bind(
        F.filter(transform(trimmed, hash_line), lambda line: line.isNotNull()),
        build_windows,
    )


def _remaining_text() -> Column:
    def join_remaining(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "covered")
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return when(
        size("covered") > 0, bind(split("row.text", "\n"), join_remaining)
    ).otherwise(col("row.text"))


def _collapse_to_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""
    starts = F.filter(
        numbers, lambda number, i: ~get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
