"""Build a training mix from raw documents: language ID, deduplication, benchmark decontamination and source weighting.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input directory containing `documents.parquet` and
`benchmark.parquet`. Every stage but the last preserves its input columns, including extra ones. See `authrisk.llm` and
each stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from authrisk.llm.decontamination import remove_contaminated
from authrisk.llm.jaccard_join import remove_near_duplicates
from authrisk.llm.language_id import fit_language_model, filter_by_language
from authrisk.llm.line_dedup import remove_repeated_lines
from authrisk.llm.mixing import assign_cyclic_weights, mix_sources
from authrisk.llm.queries import SOURCE_WEIGHTS, read_table
from authrisk.runtime import materialize_to_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, and keep the documents it classifies confidently.

    Sets `lang` to the predicted language; unlabelled documents can be kept too. Documents that contain no letters or
    match no known language are dropped. Raises an error if the corpus has no labelled documents.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence. Drop documents this empties and recompute `n_chars`."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and deduplicate identical rows."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. If the benchmark is empty, all documents are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document occurrence, ordered by `slot` and `place`, excluding empty texts."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).texts(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
