"""Select benchmark n-grams as alignment seeds and locate them in a corpus.

The unit of alignment is a *probe*: an item's words, or a span shared by many items. Probes are looked up by *keys*:

* A seed that is rare in the corpus is a key on its own.
* Two nearby common seeds form one key. Widely copied items are therefore still detected, while a single common phrase
  triggers no alignment.
* A seed shared by many items is not a key for any of them. A span of such seeds that is long enough to count as a copy
  becomes its own probe, aligned once for all its items. Shorter spans, such as templates, are not searched for.
* An item too short to allow edits has one seed covering all its words. It matches if it is rare or forms a whole line.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from authrisk.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    split_batches_by_text_size,
    coalesce_batches,
    is_letter_or_digit,
    mix64,
    positions_within_segments,
    run_starts,
)
from authrisk.llm.documents import DOC_KEY_DDL
from authrisk.llm.key_filter import KeyFilter
from authrisk.operators.skew import salted_join
from authrisk.runtime import materialize_to_parquet

# Matches one character, plus combining marks, of a script written without spaces. The two code points are the kana
# prolonged sound marks.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"

# Context window that identifies a seed's passage: this many words before the seed, and twice as many from its start.
_CONTEXT_WORDS = 8

# Number of seed occurrences that a task buffers and deduplicates locally before the shuffle.
_RUN_HITS = 2**22

# Sentinel for a masked probe word, which must not match.
NO_WORD = 0


@dataclass(frozen=True)
class SeedConfig:
    """Seed length, frequency thresholds and pairing distances.

    Attributes:
        short: Seed length in words, small enough that some seeds survive heavy editing.
        most_passages: Maximum number of distinct corpus passages containing a rare seed. Duplicates count once.
        most_items: A seed is shared if it occurs in more than this many distinct items.
        pair_distances: Allowed distances, in words, between the starts of two paired common seeds.
    """

    short: int = 3
    most_passages: int = 8
    most_items: int = 4
    pair_distances: range = range(2, 17)

    def pairs(
        self, positions: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (left indices, right indices, keys) for nearby seed pairs. `positions` must be ascending."""
        for lag in range(1, self.pair_distances.stop):
            distances = positions[lag:] - positions[:-lag]
            left_indices = np.flatnonzero(
                (distances >= self.pair_distances.start)
                & (distances < self.pair_distances.stop)
            )
            left, right = (
                seeds[indices].view(np.uint64)
                for indices in (left_indices, left_indices + lag)
            )
            yield left_indices, left_indices + lag, mix64(
                left * GOLDEN_RATIO_64 + right
            ).view(np.int64)


def segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Pad each character of an unspaced script with spaces so that it is tokenized as a separate word."""
    return pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")


def digest(*columns: str) -> Column:
    """Return a 128-bit hash of `columns` for identifying duplicate rows."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def tokenize_items(items: DataFrame, config: SeedConfig, least_words: int) -> DataFrame:
    """Return `doc`, `words`, the ordered `seeds` and `probe` (a digest of the words) for each keyed item with words."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words = Words.of(
                segment_unspaced_scripts(batch["text"]), is_letter_or_digit
            )
            item_lengths = np.diff(words.bounds)[words.rows]
            seed_sizes = np.where(
                item_lengths < least_words, item_lengths, config.short
            )
            seed_starts = np.flatnonzero(words.remaining() >= seed_sizes)
            seeds = np.zeros(len(seed_sizes), np.int64)
            for size in np.unique(seed_sizes).tolist():
                seeds[seed_sizes == size] = words.ngrams(size)[seed_sizes == size].view(
                    np.int64
                )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "words": pa.ListArray.from_arrays(
                        words.bounds, words.hashes.astype(np.int32)
                    ),
                    "seeds": pa.ListArray.from_arrays(
                        np.searchsorted(seed_starts, words.bounds), seeds[seed_starts]
                    ),
                }
            )

    tokenized = items.mapInArrow(
        tokenize, f"{DOC_KEY_DDL}, words array<int>, seeds array<long>"
    ).where(F.size("words") > 0)
    return tokenized.withColumn("probe", digest("words"))


def with_seed_positions(
    probes: DataFrame, keys: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the sorted positions of each probe's seeds found in `keys`, which must be distinct."""
    seeds = probes.select("probe", posexplode("seeds").alias("at", "key"))
    matches_by_probe = salted_join(
        seeds, keys.select("key"), ["key"], by=xxhash64("probe")
    ).groupBy("probe")
    joined = probes.join(
        matches_by_probe.agg(sort_array(collect_list("at")).alias(output_col)),
        "probe",
        "left",
    )
    return joined.withColumn(output_col, coalesce(output_col, array()))


def with_shared_spans(probes: DataFrame, config: SeedConfig) -> DataFrame:
    """Add the `shared` seed positions, the spans they form (`stretches`) and `own_words` to distinct probes.

    Each span has a `first` word and a `size` of at least twice the seed length. Its words are masked in `own_words`.
    """
    probe_counts = (
        probes.select(explode(array_distinct("seeds")).alias("key"))
        .groupBy("key")
        .count()
    )
    shared = col("shared")
    first_positions = F.filter(
        shared, lambda pos, i: ~get(shared, i - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        shared, lambda pos, i: ~get(shared, i + 1).eqNullSafe(pos + 1)
    )

    def make_span(first: Column, last: Column) -> Column:
        return struct(first.alias("first"), (last - first + config.short).alias("size"))

    def mask_shared_word(word: Column, pos: Column) -> Column:
        is_boilerplate = exists(
            "stretches",
            lambda span: (pos >= span["first"]) & (pos < span["first"] + span["size"]),
        )
        return when(is_boilerplate, NO_WORD).otherwise(word)

    long_spans = F.filter(
        zip_with(first_positions, last_positions, make_span),
        lambda span: span["size"] >= 2 * config.short,
    )
    return (
        with_seed_positions(
            probes, probe_counts.where(col("count") > config.most_items), "shared"
        )
        .withColumn("stretches", long_spans)
        .withColumn("own_words", transform("words", mask_shared_word))
    )


def find_common_seeds(
    corpus: DataFrame, probes: DataFrame, config: SeedConfig, seed_sizes: Sequence[int]
) -> DataFrame:
    """Return the `key` of every probe seed that is common in the corpus, possibly with a few non-seed hashes.

    Each task emits only as many passages per seed as are needed to exceed the threshold, which keeps the classification
    exact and avoids hot keys.
    """
    seed_filter = KeyFilter(probes.select(explode("seeds").alias("key")), lit(1))

    def find_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(segment_unspaced_scripts(batch["text"]), is_letter_or_digit)
        positions, keys, _ = np.hstack(
            [_find_ngram_hits(words, size, seed_filter) for size in seed_sizes]
        )
        passage_hashes, (text_starts, text_ends) = np.zeros(
            len(positions), np.uint64
        ), _text_bounds(words, positions)
        for shift in range(-_CONTEXT_WORDS, 2 * _CONTEXT_WORDS):
            passage_hashes = (
                passage_hashes * GOLDEN_RATIO_64
                + words.hashes[np.clip(positions + shift, text_starts, text_ends - 1)]
            )
        return pa.record_batch(
            [keys, passage_hashes.view(np.int64)], ["key", "passage"]
        )

    def limit_passages_per_seed(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered in coalesce_batches(
            map(find_occurrences, split_batches_by_text_size(batches)), _RUN_HITS
        ):
            distinct = (
                buffered.group_by(["key", "passage"], use_threads=False)
                .aggregate([])
                .sort_by("key")
            )
            index_in_key = positions_within_segments(
                np.diff(run_starts(distinct["key"].to_numpy()), append=len(distinct))
            )
            yield from distinct.filter(
                index_in_key <= config.most_passages
            ).to_batches()

    passages = (
        corpus.select("text")
        .mapInArrow(limit_passages_per_seed, "key long, passage long")
        .distinct()
    )
    return materialize_to_parquet(
        passages.groupBy("key").count().where(col("count") > config.most_passages)
    )


def build_probe_keys(probes: DataFrame, config: SeedConfig) -> DataFrame:
    """Return each distinct `key` per `probe`, with the probe's `size` in words, from `shared` and `common` positions."""

    def compute_keys(
        seeds: np.ndarray, shared: np.ndarray, common: np.ndarray
    ) -> np.ndarray:
        is_unshared = np.ones(len(seeds), bool)
        is_unshared[shared] = False
        keys = [
            np.delete(seeds, np.concatenate([shared, common])),
            _to_line_keys(seeds[: int(len(seeds) == 1)]),
        ]
        for left, right, pair_keys in config.pairs(common, seeds[common]):
            keys.append(
                pair_keys[is_unshared[common[left]] | is_unshared[common[right]]]
            )
        return np.unique(np.concatenate(keys))

    @arrow_udf("array<long>")
    def list_keys(seeds: pa.Array, shared: pa.Array, common: pa.Array) -> pa.Array:
        arrays = (
            column.to_numpy(zero_copy_only=False) for column in (seeds, shared, common)
        )
        return pa.array(list(map(compute_keys, *arrays)), pa.list_(pa.int64()))

    probe_keys = probes.select(
        "probe",
        F.size("words").alias("size"),
        list_keys("seeds", "shared", "common").alias("keys"),
    )
    return probe_keys.select("probe", "size", explode("keys").alias("key"))


def extract_passages(
    corpus: DataFrame,
    key_radii: KeyFilter,
    common_seeds: KeyFilter,
    config: SeedConfig,
    seed_sizes: Sequence[int],
    line_sizes: Sequence[int],
) -> DataFrame:
    """Extract the context window around each candidate key, merging windows that touch or overlap.

    Rows contain `doc`, `offset`, `words`, the matched keys (`key`) and their positions (`at`). Identical passages have
    the same `passage` digest.

    Args:
        corpus: Keyed documents.
        key_radii: Maps each key to the number of context words its probes may need on either side.
        common_seeds: The seeds that are matched in pairs.
        config: The seed pairing settings.
        seed_sizes: The seed lengths, in words.
        line_sizes: The lengths of the seeds that are matched as whole lines.
    """

    def find_hits(texts: pa.Array, words: Words) -> Iterator[np.ndarray]:
        yield from (_find_ngram_hits(words, size, key_radii) for size in seed_sizes)
        positions, seeds, _ = _find_ngram_hits(words, config.short, common_seeds)
        # Add a gap between the positions of different texts so that no pair crosses a document boundary.
        for indices, _, keys in config.pairs(
            positions + words.rows[positions] * config.pair_distances.stop, seeds
        ):
            yield _filter_keys(positions[indices], keys, key_radii)
        if line_sizes:
            line_starts = words.line_starts(texts, "\n")
            for size in line_sizes:
                indices = line_starts[
                    np.diff(line_starts, append=len(words.hashes)) == size
                ]
                yield _filter_keys(
                    indices,
                    _to_line_keys(words.ngrams(size)[indices].view(np.int64)),
                    key_radii,
                )

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            texts = segment_unspaced_scripts(batch["text"])
            words = Words.of(texts, is_letter_or_digit)
            hits = np.hstack(list(find_hits(texts, words)))
            if not hits.size:
                continue
            positions, keys, radii = hits[
                :, np.lexsort([hits[1], hits[0] - hits[2], words.rows[hits[0]]])
            ]
            text_starts, text_ends = _text_bounds(words, positions)
            starts, ends = np.maximum(
                positions - radii, text_starts
            ), np.maximum.accumulate(np.minimum(positions + radii, text_ends))
            groups = np.split(
                np.arange(len(positions)), np.flatnonzero(starts[1:] >= ends[:-1]) + 1
            )
            first_hits = [group[0] for group in groups]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(words.rows[positions[first_hits]]),
                    "offset": (starts - text_starts)[first_hits],
                    "words": [
                        words.hashes[starts[group[0]] : ends[group[-1]]].astype(
                            np.int32
                        )
                        for group in groups
                    ],
                    "key": [keys[group] for group in groups],
                    "at": [
                        (positions[group] - starts[group[0]]).astype(np.int32)
                        for group in groups
                    ],
                }
            )

    passages = corpus.mapInArrow(
        extract_windows,
        f"{DOC_KEY_DDL}, offset long, words array<int>, key array<long>, at array<int>",
    )
    return passages.withColumn("passage", digest("words", "key", "at"))


def _find_ngram_hits(words: Words, size: int, key_filter: KeyFilter) -> np.ndarray:
    """Return the start positions, hashes and filter values of the complete n-grams in `key_filter`, as three rows."""
    hits = _filter_keys(
        np.arange(len(words.hashes)), words.ngrams(size).view(np.int64), key_filter
    )
    return hits[:, hits[0] + size <= _text_bounds(words, hits[0])[1]]


def _filter_keys(
    positions: np.ndarray, keys: np.ndarray, key_filter: KeyFilter
) -> np.ndarray:
    found, values = key_filter.find(keys)
    return np.stack([positions[found], keys[found], values])


def _text_bounds(words: Words, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return words.bounds[words.rows[positions]], words.bounds[words.rows[positions] + 1]


def _to_line_keys(seeds: np.ndarray) -> np.ndarray:
    """Convert seed hashes to the keys used for whole-line matches."""
    return ~seeds
