"""Store a tokenized corpus as ORC shards that support parallel reads by trainers and document lookups.

The output directory contains two tables:

* `shards/`: one sorted file per contiguous `doc_id` range, with one row per document: its `doc_id`, `shard`, `offset`
  within the shard, `n_tokens` and `ids`. All values are integers, stored with ORC's run-length encoding (RLE v2). Files
  are split into stripes, which separate tasks can read. Each stripe has a row index with min/max statistics and a
  `doc_id` Bloom filter for every row group.
* `manifest/`: one row per `shard`, with `n_documents`, `n_tokens` and `opening`, the token count of all preceding
  shards. It is written last, so a directory without a manifest is incomplete.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from authrisk.llm.batches import lengths_to_offsets, split_batches_by_text_size
from authrisk.llm.documents import doc_id, keyed
from authrisk.llm.tokenizing import Encoder
from authrisk.runtime import broadcast_if_small

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, n_documents long, n_tokens long, opening long"
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ShardLayout:
    """Stripe, index and compression settings for the ORC files.

    Attributes:
        stripe_bytes: Stripe size, which is both the amount a writer buffers and the smallest split a task reads.
        index_rows: Documents per row group, the smallest unit that a lookup decodes. Must be at least 1,000.
        false_positives: False positive probability of each row group's Bloom filter.
        compression: Compression codec applied on top of the run-length encoding.
    """

    stripe_bytes: int = 16 * 2**20
    index_rows: int = 1000
    false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.index_rows, 5000),
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positives,
        }


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    layout: ShardLayout = ShardLayout(),
    specials_as_text: bool = False,
) -> None:
    """Tokenize each full text, append `eos_token_id`, and write the token ids to `path` in `doc_id` order.

    Texts are range-partitioned by id in a single shuffle, and each partition streams through the tokenizer into one
    file. A null or empty text produces only the EOS token. Null ids sort first, texts with the same id are ordered by
    hash, and duplicate rows are all written.

    Args:
        docs: The documents to tokenize.
        path: A new output directory for both tables, on storage accessible to all executors.
        tokenizer_file: A JSON file for the `tokenizers` library. Only needed on the driver.
        eos_token_id: The token id appended to each document.
        layout: The ORC file settings. Does not affect the data that is read back.
        specials_as_text: Whether special token strings in a document are encoded as ordinary text.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its copy of a broadcast value, so later tasks reuse the encoder and its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"], specials_as_text
            )
        shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        tokens_written = 0
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            token_ids = tokenizer_broadcast.value["encoder"].encode(
                batch["text"], eos_token_id
            )
            token_counts = token_ids.value_lengths().cast(pa.int64())
            offsets = tokens_written + lengths_to_offsets(token_counts.to_numpy())
            tokens_written = offsets[-1]
            columns = [
                batch["doc_id"],
                pa.repeat(shard, len(batch)),
                offsets[:-1],
                token_counts,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "offset", "n_tokens", "ids"]
            )

    keyed_docs = keyed(docs).select(doc_id(), "doc.version", "text")
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "version"
    ).sortWithinPartitions("doc_id", "version")
    sorted_docs.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/shards")
    tokenizer_broadcast.unpersist()

    # The aggregate has only one row per shard file, and computing it does not decode the `ids` column.
    shard_sizes = (
        _read_raw_shards(spark, path)
        .groupBy("shard")
        .agg(count("*").alias("n_documents"), F.sum("n_tokens").alias("n"))
    )
    shard_offset_expr = "sum(n) OVER (ORDER BY shard) - n AS opening"
    shard_sizes.selectExpr(
        "shard", "n_documents", "n AS n_tokens", shard_offset_expr
    ).write.orc(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty `shard` with its `n_documents`, `n_tokens` and global token offset (`opening`)."""
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`, without a shuffle."""
    return _with_global_offsets(
        _read_raw_shards(spark, path), read_manifest(spark, path)
    )


def fetch_documents(
    spark: SparkSession, path: str, doc_ids: Iterable[int]
) -> DataFrame:
    """Return the rows of `read_token_shards` for the given document ids.

    Predicate pushdown skips files and stripes by their id ranges, and row groups by the row index and Bloom filters.
    """
    return read_token_shards(spark, path).where(col("doc_id").isin(list(doc_ids)))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the rows of `read_token_shards` that overlap the global token range [`start`, `end`), trimmed to it.

    Trainers use this to resume or to read their share of an epoch. Only the row groups around the range are decoded.
    """
    manifest = read_manifest(spark, path).where(
        f"opening < {end} AND opening + n_tokens > {start}"
    )
    shard_position = struct("shard", "opening")
    first, last = manifest.agg(F.min(shard_position), F.max(shard_position)).first()
    shards = _read_raw_shards(spark, path)
    if first is None or start >= end:
        return _with_global_offsets(shards.limit(0), manifest)

    docs_up_to_start = shards.where(
        f"shard = {first.shard} AND offset <= {start - first.opening}"
    )
    first_offset = docs_up_to_start.agg(F.max("offset")).first()[0] or 0
    start_predicate = (
        f"shard > {first.shard} OR shard = {first.shard} AND offset >= {first_offset}"
    )
    end_predicate = f"shard < {last.shard} OR shard = {last.shard} AND offset < {end - last.opening}"
    slice_start = greatest("start", lit(start))
    slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
    trimmed_columns = {
        "start": slice_start,
        "n_tokens": slice_length,
        "ids": F.slice("ids", slice_start - col("start") + 1, slice_length),
    }
    return _with_global_offsets(
        shards.where(start_predicate).where(end_predicate), manifest
    ).withColumns(trimmed_columns)


def _read_raw_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")


def _with_global_offsets(shards: DataFrame, manifest: DataFrame) -> DataFrame:
    joined = shards.join(
        broadcast_if_small(manifest.select("shard", "opening")), "shard"
    )
    return joined.selectExpr("doc_id", "opening + offset AS start", "n_tokens", "ids")
