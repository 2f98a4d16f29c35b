"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Hashed word n-grams are counted in both corpora. A bucket's *log ratio* is the log of its target probability divided by
its source probability, and a document's *weight* is the mean log ratio of its features. Adding Gumbel noise and taking
the top scores samples without replacement, in proportion to exp(weight). Log ratios, weights and scores are fixed-point
integers (thousandths), so sums are order-independent and scores can be ranked with a radix sort.
"""

import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from authrisk.llm.batches import lengths_to_offsets, split_batches_by_text_size
from authrisk.llm.documents import DOC_KEY_DDL, doc_id, keyed, pack_rows, sanitised_text
from authrisk.llm.radix_sort import DIGIT_BITS, with_positions
from authrisk.operators.skew import bloom_prefilter
from authrisk.runtime import union_all, materialize_to_parquet

# Fixed-point scale for log ratios, weights and scores, in units per nat.
SCALE = 1000

_MOST_BUCKETS = 2**22
_BATCH_BYTES = 2**22

# Byte translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes space-joined word n-grams with CRC-32. Every occurrence is counted.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.

    Attributes:
        longest: Maximum n-gram length. All lengths from 1 up to this value are used.
        buckets: Number of hash buckets. An array of this length is collected and broadcast.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= _MOST_BUCKETS:
            raise ValueError(
                f"features need at least one word, and 1 to {_MOST_BUCKETS} buckets, got {self}"
            )

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket indices and per-text offsets for each n-gram length, starting with unigrams."""
        normalised = [
            text.translate(_NORMALISATION_TABLE)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        tokens = pc.ascii_split_whitespace(
            pa.array(normalised, pa.binary()).view(pa.string())
        )
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        ngrams = words = tokens.flatten().filter(is_word)
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        yield self._buckets_of(words), offsets

        for shift in range(1, min(self.longest, len(words))):
            ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], " ")
            text_ends = np.repeat(offsets[1:], np.diff(offsets))[:-shift]
            within_text = np.arange(shift, len(words)) < text_ends
            yield self._buckets_of(ngrams.filter(within_text)), lengths_to_offsets(
                np.maximum(np.diff(offsets) - shift, 0)
            )

    def _buckets_of(self, ngrams: pa.Array) -> np.ndarray:
        encoded = ngrams.view(pa.binary()).dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        return (checksums % self.buckets).take(encoded.indices.to_numpy())


@dataclass(frozen=True)
class SamplingConfig:
    """Sample size and document eligibility settings.

    Attributes:
        percent: Percentage of eligible documents to sample. The resulting count is rounded down.
        least_words: Minimum word count. In shorter documents, a few words could produce an extreme weight by chance.
        seed: Random seed, combined with the document id to derive the Gumbel noise.
    """

    percent: int = 10
    least_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(
                f"the share to draw must lie in 0..100, got {self.percent}"
            )


def count_bucket_features(
    texts: DataFrame, features: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Count the features of the `text` column per bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            for buckets, _ in features.sparse_rows(batch["text"]):
                totals += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["bucket", "count"]
        )

    partial_counts = texts.select(sanitised_text().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Return each bucket's scaled log probability ratio of `target` to `docs`, add-one smoothed and rounded down."""
    source_counts, target_counts = (
        count_bucket_features(texts, features) + 1 for texts in (docs, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(SCALE * np.log(ratios)).astype(np.int64)


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    draw: SamplingConfig = SamplingConfig(),
    digit_bits: int = DIGIT_BITS,
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score` and a 1-based `rank` (null if not sampled) for every row.

    Texts are scanned twice, for counting and for weighting, and are never shuffled. Ties are broken by ascending id,
    nulls first; a null id is hashed as an empty string to derive its noise. A null or empty text has no features and
    weight 0. Duplicate rows count separately in both corpora and get consecutive ranks. An empty target favours rare
    features.

    Args:
        docs: The documents to sample from.
        target: The corpus that the sample should resemble, with a `text` column.
        features: The feature extractor used to measure similarity.
        draw: The sampling settings.
        digit_bits: The radix sort's digit width in bits. Does not affect the result.
    """
    return _rank_documents(docs, target, features, draw, digit_bits).select(
        doc_id(), "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows of `docs` sampled by `rank_by_importance`. A Bloom filter drops most others before the shuffle."""
    sampled_keys = (
        _rank_documents(docs, target, features, draw, DIGIT_BITS)
        .where("rank IS NOT NULL")
        .select("doc")
    )
    return (
        bloom_prefilter(pack_rows(docs), sampled_keys, "doc")
        .dropDuplicates(["doc"])
        .join(sampled_keys, "doc")
        .select("row.*")
    )


def _rank_documents(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams,
    draw: SamplingConfig,
    digit_bits: int,
) -> DataFrame:
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        compute_bucket_log_ratios(docs, target, features)
    )

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            ngram_counts, log_ratio_sums = [], []
            for buckets, offsets in features.sparse_rows(batch["text"]):
                ngram_counts.append(np.diff(offsets))
                log_ratio_sums.append(
                    np.diff(lengths_to_offsets(log_ratios.value.take(buckets))[offsets])
                )
            columns = [
                batch["doc"],
                ngram_counts[0],
                sum(ngram_counts),
                sum(log_ratio_sums) // np.maximum(sum(ngram_counts), 1),
            ]
            yield pa.record_batch(columns, ["doc", "n_words", "n_features", "weight"])

    digest = sha2(concat_ws("", lit(f"{draw.seed}:"), "doc.id"), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    weighted = keyed(docs).mapInArrow(
        compute_weights, f"{DOC_KEY_DDL}, n_words long, n_features long, weight long"
    )
    scored = materialize_to_parquet(
        weighted.withColumn("score", col("weight") + floor(-SCALE * ln(-ln(uniform))))
    )

    is_eligible = col("n_words") >= draw.least_words
    eligible = scored.where(is_eligible).drop("n_words")
    ranked = with_positions(eligible, [bitwise_not("score"), col("doc.id")], digit_bits)
    rank = when(
        col("position") < draw.percent * ranked.count() // 100, col("position") + 1
    )
    return union_all([ranked.withColumn("rank", rank), scored.where(~is_eligible)])
