"""Weighted source mixing, interleaved so that every contiguous range of the mix stays close to the target weights."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_substr,
    reverse,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from authrisk.llm.documents import doc_id, keyed
from authrisk.operators.skew import with_offsets, with_sorted_offsets
from authrisk.runtime import is_small, materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Log2 of the number of range buckets that a source's documents or slots are split into to compute offsets in parallel.
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Size and granularity settings for a source mix.

    Attributes:
        share: Size of the mix, as a multiple of the corpus word count.
        most_repeats: Maximum number of epochs per source. Any shortfall is redistributed to other sources by weight.
        block_words: Number of consecutive words from one source in each block of the mix.
        seed: Seed for each source's document order, which determines the sample when a source is only partly used.
    """

    share: float = 1.0
    most_repeats: int = 3
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling and ordering plan for a source mix.

    Attributes:
        documents: Each input `row` with its `doc` key, `origin`, `size` in words, `source_size` and source's `target`.
        pieces: Word spans (`start` to `end`) of a `row` in an `epoch`. Sort by `slot`, then `place`, for the mix order.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, number of words `taken` and `source`."""
        sampled_words = self.pieces.groupBy("row").agg(
            F.sum(col("end") - col("start")).alias("taken")
        )
        usage_df = self.documents.join(sampled_words, "row", "left").fillna(
            0, ["taken"]
        )
        return usage_df.select(
            doc_id(), "size", "source_size", "target", "taken", "origin.source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text`, `source`, `epoch`, words `taken`, `slot` and `place` per sampled row and epoch.

        `slot` and `place` locate the row's first span. Each source's last text is truncated at the source's target.
        """
        samples = self.pieces.groupBy("row", "doc", "origin", "epoch").agg(
            F.max("end").alias("taken"),
            bool_or(col("end") == col("size")).alias("whole"),
            F.min("slot").alias("slot"),
            min_by("place", "slot").alias("place"),
        )
        prefix_pattern = concat(
            lit(rf"^(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{"), col("taken"), lit("}+")
        )
        text = when(col("whole"), col("text")).otherwise(
            regexp_substr("text", prefix_pattern)
        )
        # The materialized key has nullable fields. Cast to that type so the join can reuse the deduplication shuffle.
        texts = keyed(docs).withColumn(
            "doc", col("doc").cast(samples.schema["doc"].dataType)
        )
        sampled_docs = texts.dropDuplicates(["doc"]).join(samples, "doc")
        return sampled_docs.select(
            doc_id(),
            text.alias("text"),
            "origin.source",
            "epoch",
            "taken",
            "slot",
            "place",
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` in which each `source` contributes words in proportion to its `weight`.

    Each source's documents are randomly ordered, repeated as needed, and split into equal-sized blocks up to its
    target, rounded to the nearest word. The van der Corput sequence, mapped through the cumulative block counts,
    assigns a source to each slot, and a source's k-th slot gets its k-th block. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight are not sampled; duplicate weights are
    summed. Null and empty texts have no words and are never sampled. Duplicate rows count separately. Texts are read
    once and never shuffled.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    doc_sizes = keyed(
        docs,
        _source_join_key(),
        word_count.alias("size"),
        monotonically_increasing_id().alias("row"),
    ).drop("text")
    doc_sizes = materialize_to_parquet(doc_sizes)
    sources = _with_targets(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
        weights,
        config,
    )

    hashed_df = doc_sizes.withColumn("draw", xxhash64(lit(config.seed), "doc"))
    hashed_df = hashed_df.withColumn("stretch", shiftright("draw", 64 - _RANGE_BITS))
    doc_offsets = with_offsets(
        hashed_df, col("size"), ["origin"], "stretch", ["draw", "doc", "row"]
    )
    if is_small(sources):
        documents = doc_offsets.join(broadcast(sources), "origin")
    else:
        sources_by_bucket = (
            hashed_df.select("origin", "stretch").distinct().join(sources, "origin")
        )
        documents = doc_offsets.join(sources_by_bucket, ["origin", "stretch"])
    documents = materialize_to_parquet(documents.drop("draw", "stretch"))
    spans = _split_into_blocks(documents, config).join(
        _schedule(sources, config.block_words), ["origin", "block"]
    )
    return MixPlan(documents.drop("offset", "quota"), spans.drop("block"))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, ordering sources by code point with nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked_df = with_sorted_offsets(sources, lit(1), ["unnamed", "source"])
    return ranked_df.select(
        "source",
        lit(list(weights))[(col("offset") % len(weights)).cast("int")].alias("weight"),
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _with_targets(
    sources: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's `target` word count and `quota`, the target rounded to an integer."""
    positive_weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize_to_parquet(
        sources.join(positive_weights, "origin", "left").fillna(0, ["weight"])
    )
    capacity = col("source_size") * config.most_repeats

    # Increase the words per unit of weight until the shortfall from capped sources is fully redistributed.
    rate = 0.0
    while True:
        is_capped = capacity <= col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (config.share * total_words - capped_words)
                / uncapped_weight
            )
            <= rate
        ):
            break
        rate = next_rate
    target = least(capacity.cast("double"), col("weight") * rate)
    return materialize_to_parquet(
        sources.withColumns(
            {"target": target, "quota": F.round(target).cast("long")}
        ).drop("weight")
    )


def _split_into_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Split documents into the word spans that make up each `block` of each source."""
    block_size = config.block_words
    doc_start = col("first")
    block_start = col("block") * block_size
    return (
        documents.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.most_repeats - 1)))
        )
        .withColumn("first", col("epoch") * col("source_size") + col("offset"))
        .withColumn("stop", least(doc_start + col("size"), "quota"))
        .where("first < stop")
        .withColumn(
            "block",
            explode(
                expr(f"sequence(first DIV {block_size}, (stop - 1) DIV {block_size})")
            ),
        )
        .select(
            *("row", "doc", "origin", "size", "epoch", "block"),
            greatest(doc_start - block_start, lit(0)).alias("place"),
            greatest(block_start - doc_start, lit(0)).alias("start"),
            (least(block_start + block_size, "stop") - doc_start).alias("end"),
        )
    )


def _schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a `slot` to each `block` of each source.

    The first 2^n van der Corput points, scaled by 2^n, are a permutation of the integers below 2^n. Sources are
    assigned consecutive ranges of those integers, one integer per block, so each gets exactly as many slots as it has
    blocks. Slots whose point falls outside every range are unused.
    """
    block_counts = sources.where("quota > 0").selectExpr(
        "origin", f"(quota - 1) DIV {block_words} + 1 AS blocks"
    )
    n_blocks, n_sources = block_counts.agg(
        coalesce(F.sum("blocks"), lit(0)), count("*")
    ).first()
    slot_bits = max(n_blocks - 1, 1).bit_length()
    bin_size = n_blocks // max(n_sources, 2**_RANGE_BITS) + 1

    ranges = with_sorted_offsets(block_counts, col("blocks"), ["origin"]).selectExpr(
        "*",
        f"explode(sequence(offset DIV {bin_size}, (offset + blocks - 1) DIV {bin_size})) AS cell",
    )
    point = conv(reverse(lpad(F.bin("id"), slot_bits, "0")), 2, 10).cast("long")
    slots = (
        sources.sparkSession.range(2**slot_bits)
        .select(col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", expr(f"point DIV {bin_size}"))
        .join(ranges, "cell")
        .where("point >= offset AND point < offset + blocks")
        .select(
            "origin",
            "slot",
            shiftright("slot", max(slot_bits - _RANGE_BITS, slot_bits // 2)).alias(
                "stretch"
            ),
        )
    )
    ranked_df = with_offsets(
        materialize_to_parquet(slots), lit(1), ["origin"], "stretch", ["slot"]
    )
    return ranked_df.select("origin", "slot", col("offset").alias("block"))
