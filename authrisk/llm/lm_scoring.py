"""Text scoring by compressibility under a context-mixing model of the corpus."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from authrisk.llm.batches import split_batches_by_text_size, mix64, run_starts
from authrisk.llm.context_mixing import (
    WINDOW_BITS,
    Bits,
    ContextMixer,
    extract_byte_windows,
)
from authrisk.llm.documents import DOC_KEY_DDL, doc_id, keyed
from authrisk.llm.unigrams import compute_unigram_scores
from authrisk.runtime import materialize_to_parquet

TABLE_BITS = 22
SHARD_WINDOWS = 2**18

_BATCH_BYTES = 2**21
_ROW_BITS = 64 - WINDOW_BITS
_WINDOWS_PER_PASS = 2**14


def fit_context_mixer(
    train_df: DataFrame,
    table_bits: int = TABLE_BITS,
    windows_per_shard: int = SHARD_WINDOWS,
) -> ContextMixer:
    """Fit a context-mixing model on every byte of text in `train_df`.

    The corpus is aggregated into counts of distinct byte windows. These populate the predictors' hash table of
    2^`table_bits` slots, 8 bytes each, which bounds the data collected or broadcast. The mixer is then trained online
    on all windows, in shards of about `windows_per_shard`, and the shard parameters are averaged (McDonald, Hall and
    Mann, 2010). Shard assignment and training order are hash-based, so the model is independent of input partitioning.
    """

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            windows_and_counts = np.unique(
                extract_byte_windows(batch["text"])[0].view(np.int64),
                return_counts=True,
            )
            yield pa.record_batch(list(windows_and_counts), ["window", "seen"])

    def count_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << table_bits, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _WINDOWS_PER_PASS):
                windows, frequencies = (
                    column.to_numpy()
                    for column in batch.slice(start, _WINDOWS_PER_PASS).columns
                )
                bits = Bits.of(windows.view(np.uint64), 1 << table_bits)
                for slots in bits.slots:
                    np.add.at(
                        totals,
                        (2 * slots + bits.values).ravel(),
                        np.repeat(frequencies, 8),
                    )
        for start in range(0, len(totals), _WINDOWS_PER_PASS):
            cells = start + np.flatnonzero(totals[start : start + _WINDOWS_PER_PASS])
            yield pa.record_batch(
                [cells.astype(np.int32), totals[cells]], ["cell", "seen"]
            )

    partial_counts = (
        keyed(train_df)
        .select("text")
        .mapInArrow(count_windows, "window long, seen long")
    )
    windows = materialize_to_parquet(
        partial_counts.groupBy("window").agg(F.sum("seen").alias("seen"))
    )
    cells = (
        windows.mapInArrow(count_bits, "cell int, seen long")
        .groupBy("cell")
        .agg(F.sum("seen").cast("float"))
    )
    counts = np.zeros((1 << table_bits, 2), np.float32)
    for cell_batch in cells.toArrow().to_batches():
        counts.flat[cell_batch[0].to_numpy()] = cell_batch[1].to_numpy()
    counts_bc = train_df.sparkSession.sparkContext.broadcast(counts)

    def train_shard(shard: pa.Table) -> pa.Table:
        model = ContextMixer.untrained(counts_bc.value)
        shard_windows = shard["window"].to_numpy().view(np.uint64)
        order = np.argsort(mix64(shard_windows))
        model.learn(shard_windows[order], shard["seen"].to_numpy()[order])
        return pa.table(
            {"place": np.arange(len(model.parameters())), "value": model.parameters()}
        )

    sharded_df = windows.withColumn(
        "shard", pmod(xxhash64("window"), windows.count() // windows_per_shard + 1)
    )
    shard_params = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "place long, value float"
    )
    mean_params = shard_params.groupBy("place").avg("value").toArrow().sort_by("place")
    counts_bc.unpersist()
    model = ContextMixer.untrained(counts)
    return (
        model.with_parameters(mean_params[1].to_numpy()) if len(mean_params) else model
    )


def code_lengths(docs: DataFrame, model: ContextMixer) -> DataFrame:
    """Return each row's `doc` key, `n_bytes` and code length in `bits` under `model`, including the end-of-text marker.

    The model is not updated during scoring, so each text is scored independently. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            packed, sizes = extract_byte_windows(batch["text"])
            packed <<= _ROW_BITS
            packed |= np.repeat(np.arange(len(batch), dtype=np.uint32), sizes)
            packed.sort()
            starts = run_starts(packed >> _ROW_BITS)
            lengths = model_bc.value.code_lengths(packed[starts] >> _ROW_BITS)
            packed &= 2**_ROW_BITS - 1
            bits = np.bincount(
                packed.view(np.int64),
                np.repeat(lengths, np.diff(starts, append=len(packed))),
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "n_bytes": sizes - 1, "bits": bits}
            )

    return keyed(docs).mapInArrow(
        score_batches, f"{DOC_KEY_DDL}, n_bytes long, bits double"
    )


def score_texts(
    docs: DataFrame, train_df: DataFrame, table_bits: int = TABLE_BITS
) -> DataFrame:
    """Score every row of `docs` with unigram and context-mixing models fitted on `train_df`.

    The result has `doc_id`, the columns of `compute_unigram_scores`, `score` (the log10 probability of the text under
    the context mixer), `n_bytes`, and `bits_per_byte`, which counts the end-of-text marker as one byte.

    Null and empty texts cost only the end-of-text marker. Duplicate rows each count in training and get the same
    scores. Without training data, every byte costs 8 bits.
    """
    code_lengths_df = code_lengths(
        docs, fit_context_mixer(train_df, table_bits)
    ).dropDuplicates(["doc"])
    return (
        compute_unigram_scores(docs, train_df)
        .join(code_lengths_df, "doc")
        .select(
            doc_id(),
            *("n_tokens", "n_known", "train_tokens", "base_score"),
            (-col("bits") * math.log10(2)).alias("score"),
            "n_bytes",
            (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
        )
    )
