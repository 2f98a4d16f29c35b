"""Smoothed unigram model, used as a baseline for language model scores."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from authrisk.llm.batches import split_batches_by_text_size
from authrisk.llm.documents import DOC_KEY_DDL, keyed
from authrisk.operators.skew import salted_join
from authrisk.runtime import materialize_to_parquet

MAX_FREQUENT_WORDS = 2**18

# Words never contain spaces, so a space is a safe end-of-text token.
_END_TOKEN = " "
_MAX_FREQUENT_WORD_LENGTH = 64
_BATCH_BYTES = 2**22
_PARTIAL_SCORE_SCHEMA = (
    f"{DOC_KEY_DDL}, n_tokens long, n_known long, gain double, rare array<string>"
)


def compute_unigram_scores(
    docs: DataFrame,
    training_docs: DataFrame,
    smoothing: float = 0.1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return the `doc` key, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each row.

    Texts are ASCII-lowercased, split on ASCII whitespace and given an end-of-text token. A token that occurs c times in
    `training_docs` contributes log10((c + s) / (N + s * (V + 1))), where N is the total training token count, V is the
    vocabulary size and s is `smoothing`.

    All counts are exact. Counts for up to `max_frequent_words` of the most frequent short tokens are broadcast, so only
    the remaining tokens need a shuffle join.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            yield pa.record_batch(
                pc.value_counts(_tokenize(batch["text"])[0]).flatten(),
                ["token", "seen"],
            )

    partial_counts = (
        keyed(training_docs)
        .select("text")
        .mapInArrow(count_tokens, "token string, seen long")
    )
    vocabulary = materialize_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("seen").alias("seen"))
    )
    total_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("seen"), lit(0)), count("*")
    ).first()
    frequent_tokens = (
        _get_most_frequent_tokens(vocabulary, max_frequent_words)
        .toArrow()
        .combine_chunks()
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(frequent_tokens)

    # A token's gain is its log probability minus that of an out-of-vocabulary token.
    def score_frequent_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gains = np.append(
            np.log10(broadcast_counts.value["seen"].to_numpy() / smoothing + 1), 0
        )
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            tokens, row_ids = _tokenize(batch["text"])
            vocab_indices = (
                pc.index_in(tokens, broadcast_counts.value["token"])
                .fill_null(-1)
                .to_numpy()
            )
            rare_indices = np.flatnonzero(vocab_indices < 0)
            rare_indices = rare_indices[
                np.argsort(row_ids[rare_indices], kind="stable")
            ]
            offsets = np.searchsorted(row_ids[rare_indices], np.arange(len(batch) + 1))
            token_counts = np.bincount(row_ids)
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_tokens": token_counts,
                    "n_known": token_counts - np.diff(offsets),
                    "gain": np.bincount(row_ids, gains[vocab_indices]),
                    "rare": pa.ListArray.from_arrays(
                        offsets, tokens.take(rare_indices)
                    ),
                }
            )

    partial_scores = keyed(docs).mapInArrow(
        score_frequent_tokens, _PARTIAL_SCORE_SCHEMA
    )
    partial_scores = materialize_to_parquet(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
    rare_scores = (
        salted_join(rare_tokens, vocabulary, ["token"], by=xxhash64("row"))
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("seen") / smoothing + 1)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(smoothing / (total_tokens + smoothing * (vocab_size + 1)))
    return (
        partial_scores.join(rare_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            "doc",
            "n_tokens",
            (col("n_known") + col("rare_known")).alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (col("n_tokens") * oov_log_prob + col("gain") + col("rare_gain")).alias(
                "base_score"
            ),
        )
    )


def _get_most_frequent_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` short tokens, taking whole frequency buckets from the top to avoid sorting the vocabulary."""
    short_tokens = vocabulary.where(octet_length("token") <= _MAX_FREQUENT_WORD_LENGTH)
    frequency_bucket = floor(4 * log2("seen"))
    for bucket, bucket_size in sorted(
        short_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            return short_tokens.where(frequency_bucket > bucket)
    return short_tokens


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of tokens and the index of each token's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    row_ids = np.repeat(np.arange(len(texts)), word_lists.value_lengths())[
        is_nonempty.to_numpy(zero_copy_only=False)
    ]
    tokens = pa.concat_arrays(
        [words.filter(is_nonempty), pa.repeat(_END_TOKEN, len(texts))]
    )
    return tokens, np.append(row_ids, np.arange(len(texts)))
