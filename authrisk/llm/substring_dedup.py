"""Deduplicate passages across a corpus by hashing lines or paragraphs, keeping the first occurrence."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    sort_array,
    when,
    xxhash64,
)

from authrisk.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    split_batches_by_text_size,
    coalesce_batches,
    is_not_space,
    mix64,
    positions_within_segments,
)
from authrisk.llm.documents import DOC_KEY_DDL, doc_id, keyed

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"

# Number of units that a task buffers and deduplicates locally before the shuffle. Each takes 40 bytes.
_RUN_UNITS = 2**20

_UNIT_SCHEMA = (
    f"{DOC_KEY_DDL}, high long, low long, first_word int, words int, whole boolean"
)
_RESULT_SCHEMA = "doc_id long, text string, removed_chars long, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class UnitSplitter:
    """Splits texts into the units that are hashed for deduplication.

    Units are compared by their lowercased, whitespace-delimited words. Symbols and punctuation are significant, so
    `a - b` is not a duplicate of `a + b`.

    A passage pasted into the middle of a line shares no whole line with its source, so long lines are split into chunks
    by winnowing (Schleimer, Wilkerson and Aiken, 2003): a chunk starts at the minimum-hash word of each window of
    `most_words` words. Boundaries depend only on nearby words, so two copies of a passage have the same units, except
    for fewer than 2 * `most_words` words at their ends. Each chunk is hashed with its neighbouring words, `most_words`
    in total, so that short chunks do not match by chance.

    Attributes:
        separator: The regex that separates units, such as `LINE_SEPARATOR` or `PARAGRAPH_SEPARATOR`.
        most_words: Maximum number of words per unit. If None, lines or paragraphs are not split further.
    """

    separator: str = LINE_SEPARATOR
    most_words: int | None = 16

    def first_words(self, line_starts: np.ndarray, words: Words) -> np.ndarray:
        """Return the index of each unit's first word."""
        is_unit_start = np.zeros(len(words.hashes), bool)
        is_unit_start[line_starts] = True
        if self.most_words and len(words.hashes) >= self.most_words:
            line_ids = sliding_window_view(np.cumsum(is_unit_start), self.most_words)
            min_positions = np.arange(len(line_ids)) + sliding_window_view(
                words.hashes, self.most_words
            ).argmin(axis=1)
            is_unit_start[min_positions[line_ids[:, 0] == line_ids[:, -1]]] = True
        return np.flatnonzero(is_unit_start)

    def spans(
        self, text: str, word_starts: np.ndarray, word_ends: np.ndarray, cuts: list[int]
    ) -> list[tuple[int, int]]:
        """Convert `cuts`, a list of alternating start and exclusive end word indices, to character offset pairs."""
        line_offsets = np.array(
            [
                0,
                *(match.end() for match in re.finditer(self.separator, text)),
                len(text),
            ]
        )
        # Line index of each word, plus a sentinel for lookups before the first word and after the last.
        line_ids = np.append(
            np.searchsorted(line_offsets, word_starts, "right") - 1, -1
        )
        first = np.array(cuts[::2])
        last = np.array(cuts[1::2]) - 1
        ends_line = line_ids[last] != line_ids[last + 1]
        is_whole_line = ends_line & (line_ids[first] != line_ids[first - 1])
        start = np.where(
            is_whole_line, line_offsets[line_ids[first]], word_starts[first]
        )
        end = np.select(
            [is_whole_line, ends_line],
            [line_offsets[line_ids[last] + 1], word_ends[last]],
            word_starts.take(last + 1, mode="clip"),
        )
        return list(zip(start.tolist(), end.tolist()))


def find_duplicate_spans(
    docs: DataFrame, units: UnitSplitter = UnitSplitter(), least_words: int = 20
) -> DataFrame:
    """Return the spans to remove, as `doc` and the word indices `first_word` and `end_word` (exclusive).

    Units are grouped across the corpus by a 128-bit digest and ranked by `doc_id` and offset. The first occurrence in
    each group is kept. Later ones are removed where consecutive duplicates cover at least `least_words` words, which
    preserves short phrases that recur by chance. The defaults find every later copy of a passage of over 50 words.

    A whole line or paragraph that duplicates an earlier one is removed regardless of its length.
    """
    # Duplicates found within a task have a null digest and need no ranking, so salt them to spread them over partitions.
    # This avoids skew: however frequent a unit is, its group has only one row per buffered batch of each task.
    salt = xxhash64("doc", "first_word")
    hashed = keyed(docs).mapInArrow(
        partial(_dedup_units_in_partition, units=units, least_words=least_words),
        _UNIT_SCHEMA,
    )
    hashed = hashed.withColumn("high", coalesce("high", salt))
    rank = F.rank().over(Window.partitionBy("high", "low").orderBy("doc", "first_word"))
    duplicates = hashed.withColumn("rank", rank).where("low IS NULL OR rank > 1")

    spans = _merge_spans(
        duplicates.withColumn("end_word", col("first_word") + col("words")),
        "doc",
        "whole",
    )
    return _merge_spans(
        spans.where(
            col("whole") | (col("end_word") - col("first_word") >= least_words)
        ),
        "doc",
    )


def dedup_substrings(
    docs: DataFrame, units: UnitSplitter = UnitSplitter(), least_words: int = 20
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each document.

    Returns `doc_id`, the deduplicated `text`, `removed_chars` and the `removed` spans for every row.

    Whole lines are removed with their indentation, their line ending and any blank lines between them. Other lines are
    preserved byte for byte, unless a passage is removed from one, which keeps its indentation and line ending. Offsets
    refer to the original text. Blank and null texts are unchanged. Duplicate rows count as one occurrence and all get
    the same result.
    """
    spans_by_doc = find_duplicate_spans(docs, units, least_words).groupBy("doc")
    cuts_by_doc = spans_by_doc.agg(
        flatten(sort_array(collect_list(array("first_word", "end_word")))).alias("cuts")
    )
    joined = keyed(docs, isnull("text").alias("absent")).join(
        cuts_by_doc, "doc", "left"
    )
    return joined.select(doc_id(), "text", "absent", "cuts").mapInArrow(
        partial(_remove_spans, units=units), _RESULT_SCHEMA
    )


def _merge_spans(spans: DataFrame, *group: str) -> DataFrame:
    """Merge adjacent or overlapping spans within each group."""
    window = Window.partitionBy(*group).orderBy("first_word")
    max_previous_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", when(col("first_word") <= max_previous_end, 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*group, "span")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .drop("span")
    )


def _dedup_units_in_partition(
    batches: Iterable[pa.RecordBatch], units: UnitSplitter, least_words: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's units, nulling the digest of later copies and dropping duplicate rows per buffered batch."""
    for buffered in coalesce_batches(
        (
            _hash_units(batch, units, least_words)
            for batch in split_batches_by_text_size(batches)
        ),
        _RUN_UNITS,
    ):
        ids, versions, high, low, starts, sizes, is_whole_line = (
            buffered.flatten().columns
        )
        sort_keys = [
            key.to_numpy()
            for key in (high, low, ids.is_valid(), ids.fill_null(0), versions, starts)
        ]
        order = np.lexsort(sort_keys[::-1])
        equals_previous = np.zeros((len(sort_keys), len(buffered)), bool)
        equals_previous[:, order[1:]] = [np.diff(key[order]) == 0 for key in sort_keys]
        is_duplicate_unit, is_duplicate_row = equals_previous[:2].all(
            axis=0
        ), equals_previous.all(axis=0)
        digest = (pa.array(half, mask=is_duplicate_unit) for half in sort_keys[:2])
        masked = pa.table(
            [buffered["doc"], *digest, starts, sizes, is_whole_line],
            buffered.column_names,
        )
        yield from masked.filter(~is_duplicate_row).to_batches()


def _hash_units(
    batch: pa.RecordBatch, units: UnitSplitter, least_words: int
) -> pa.RecordBatch:
    """Hash every unit, and emit an extra row flagged as `whole` for each line shorter than `least_words`."""
    words = Words.of(batch["text"], is_not_space)
    line_starts = words.line_starts(batch["text"], units.separator)
    chunk_starts = units.first_words(line_starts, words)
    line_sizes, chunk_sizes = (
        np.diff(offsets, append=len(words.hashes))
        for offsets in (line_starts, chunk_starts)
    )

    # Hash each chunk with the words after it, or with the last words of its line if too few follow.
    line_ids = np.searchsorted(line_starts, chunk_starts, "right") - 1
    window_sizes = np.minimum(
        line_sizes[line_ids], units.most_words or line_sizes[line_ids]
    )
    window_starts = np.minimum(
        chunk_starts, (line_starts + line_sizes)[line_ids] - window_sizes
    )
    short_lines = np.stack([line_starts, line_sizes] * 2)[:, line_sizes < least_words]
    starts, sizes, *windows = np.hstack(
        [[chunk_starts, chunk_sizes, window_starts, window_sizes], short_lines]
    )
    high, low = _hash_spans(words, *windows) + (starts - windows[0]) * 2
    rows = words.rows[starts]
    is_whole_line = np.arange(len(starts)) >= len(chunk_starts)
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            # Flip a digest bit so that whole lines are ranked separately from identical chunks of longer lines.
            "high": high ^ is_whole_line,
            "low": low,
            "first_word": (starts - words.bounds[rows]).astype(np.int32),
            "words": sizes.astype(np.int32),
            "whole": is_whole_line,
        }
    )


def _hash_spans(words: Words, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash the word spans given by `starts` and `sizes`, returning the high and low digest halves as two rows."""
    positions = positions_within_segments(sizes)
    offsets = lengths_to_offsets(sizes)[:-1]
    positional_hashes = mix64(
        words.hashes[np.repeat(starts, sizes) + positions]
        + positions.view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.stack(
        [
            np.add.reduceat(half, offsets).view(np.int64)
            for half in (positional_hashes, mix64(positional_hashes))
        ]
    )


def _remove_spans(
    batches: Iterable[pa.RecordBatch], units: UnitSplitter
) -> Iterator[pa.RecordBatch]:
    """Convert each text's `cuts` from word indices to character offsets, and remove those spans."""
    for batch in split_batches_by_text_size(batches):
        texts, cuts = batch["text"].to_pylist(), batch["cuts"].to_pylist()
        affected_rows, removed = np.flatnonzero(batch["cuts"].is_valid()), [
            [] for _ in texts
        ]
        words = (
            Words.of(batch["text"].take(affected_rows), is_not_space)
            if len(affected_rows)
            else None
        )
        for i, row in enumerate(affected_rows):
            word_slice = slice(*words.bounds[i : i + 2])
            removed[row] = units.spans(
                texts[row], words.starts[word_slice], words.ends[word_slice], cuts[row]
            )
            starts, ends = zip(*removed[row])
            texts[row] = "".join(
                texts[row][start:end] for start, end in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(
                    texts,
                    pa.string(),
                    mask=batch["absent"].to_numpy(zero_copy_only=False),
                ),
                "removed_chars": [
                    sum(end - start for start, end in spans) for spans in removed
                ],
                "removed": pa.array(
                    removed,
                    pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
                ),
            }
        )
