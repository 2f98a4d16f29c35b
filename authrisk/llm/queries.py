"""Predefined queries that run each corpus operator on a full input table with its default parameters."""

import os
import zlib
from datetime import UTC, datetime
from importlib.resources import files
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, sha2

from authrisk.llm.batches import lengths_to_offsets
from authrisk.llm.decontamination import flag_contaminated
from authrisk.llm.documents import crc_fold
from authrisk.llm.exact_dedup import find_exact_duplicates
from authrisk.llm.infilling import fill_in_middle, restore_text
from authrisk.llm.jaccard_join import jaccard_join
from authrisk.llm.language_id import fit_language_model, identify_languages
from authrisk.llm.line_dedup import dedup_lines
from authrisk.llm.lm_scoring import score_texts
from authrisk.llm.mixing import assign_cyclic_weights, mix_sources
from authrisk.llm.resampling import rank_by_importance
from authrisk.llm.substring_dedup import dedup_substrings
from authrisk.llm.token_shards import read_token_shards, write_token_shards
from authrisk.llm.warc import read_archive, write_archive
from authrisk.runtime import new_scratch_path

# Weights assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

# Tokenizer file name in the directory set by the TOKENIZER_DIR environment variable, and the end-of-document token ID.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL that produces the same rows as the named query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus, flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir)
    is_held_out = crc_fold(10) == 0
    scores = score_texts(docs, docs.where(~is_held_out))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch directory and read back each record's metadata."""
    archive_dir = new_scratch_path(spark)
    write_archive(
        read_table(spark, data_dir, "pages"), archive_dir, captured=datetime.now(UTC)
    )
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line sequences that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ID among documents with identical text."""
    groups = find_exact_duplicates(read_table(spark, data_dir), keep="largest")
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document in a mix with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus, flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir)
    is_held_out = crc_fold(4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus, and report their positions."""
    return dedup_substrings(read_table(spark, data_dir))


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token IDs to ORC shards in the shared scratch directory and read back a summary of each document."""

    @arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    shard_dir = new_scratch_path(spark)
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_shards(
        read_table(spark, data_dir),
        shard_dir,
        f"{tokenizer_dir}/{TOKENIZER_FILE}",
        EOS_TOKEN_ID,
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle metadata with digests of the transformed and restored text."""
    examples = fill_in_middle(read_table(spark, data_dir))
    text = col("text")
    digests = {
        "output_sha256": sha2(text, 256),
        "restored_sha256": sha2(restore_text(text, col("form")), 256),
    }
    return examples.withColumns(digests).drop("text")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark and its rank in the 10% selected by importance resampling."""
    return rank_by_importance(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


QUERIES = (
    language_model_scores,
    benchmark_contamination,
    archived_pages,
    deduplicated_lines,
    near_duplicate_classes,
    exact_duplicate_groups,
    source_mix,
    document_languages,
    deduplicated_passages,
    tokenized_documents,
    infilled_documents,
    resampled_documents,
)
