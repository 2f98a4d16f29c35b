"""Finding copies of benchmark items in training text: rare n-gram seeds, then Smith-Waterman alignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from authrisk.llm import seeding as seeds
from authrisk.llm.alignment import Aligner
from authrisk.llm.documents import doc_id, keyed, without
from authrisk.llm.key_filter import KeyFilter
from authrisk.llm.seeding import SeedConfig
from authrisk.operators.skew import salted_join
from authrisk.runtime import materialize_to_parquet


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig = SeedConfig(),
    aligner: Aligner = Aligner(),
) -> DataFrame:
    """Every passage that copies a `benchmark` item: `doc`, `item_id`, `score`, `similarity`, `start_word`, `end_word`.

    Words are lower-cased runs of letters and digits; in scripts written without spaces, such as Chinese, each character
    is one. `similarity` is the score over that of an unedited copy. The corpus is read twice: to count the passages
    that each seed stands in, and to cut out those around the keys that `authrisk.llm.seeding` describes. Only those are
    shuffled, and equal ones are aligned once. The benchmark may have any size, as only bounded filters are broadcast.

    An item of fewer than the aligner's `least_words` must be copied whole, and counts only where it is a whole line
    unless it is rare in the corpus. Items without words match nothing. Repeated items count once. A very long item is
    aligned whole, in time that grows with its length times the passage's, and widens only the passages that it hits.
    """
    items = keyed(benchmark.select(col("item_id").alias("doc_id"), "text")).distinct()
    least_words = max(aligner.least_words, seeding.short + 1)
    probes, members = _build_probes(
        materialize_to_parquet(seeds.tokenize_items(items, seeding, least_words)),
        seeding,
        aligner,
    )
    occurrences, keys = _find_candidate_passages(keyed(docs), probes, seeding, aligner)
    passages = materialize_to_parquet(
        occurrences.drop("doc", "offset").dropDuplicates(["passage"])
    )
    aligned = materialize_to_parquet(
        _align_candidates(_candidates(passages, keys), passages, probes, aligner)
    )

    # An item may be reached both by its own keys and through a stretch that it shares. The higher score stands.
    score = col("score")
    item_size = col("item_size")
    copies = materialize_to_parquet(
        salted_join(aligned, members, ["probe"], by=xxhash64("passage"))
        .where(col("suffices") | (score >= aligner.needed_score(item_size)))
        .groupBy("passage", "item", "item_size")
        .agg(F.min(struct(-score, "start", "end", "score")).alias("best"))
        .select(
            "passage",
            col("item.id").alias("item_id"),
            "item_size",
            "best.score",
            "best.start",
            "best.end",
        )
    )
    places = occurrences.select("passage", "doc", "offset")
    return salted_join(
        places, copies, ["passage"], by=xxhash64("doc", "offset")
    ).select(
        "doc",
        "item_id",
        "score",
        (score / (aligner.match * item_size)).alias("similarity"),
        (col("offset") + col("start")).alias("start_word"),
        (col("offset") + col("end")).alias("end_word"),
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig = SeedConfig(),
    aligner: Aligner = Aligner(),
) -> DataFrame:
    """For every row: `doc_id`, whether it is `contaminated`, by how many items, and the closest of `find_leaks`.

    Of equally close ones, that with the lowest `item_id` and then the earliest is named. A clean document, as a null or
    empty one is, has a `similarity` of 0 and nulls for the rest. Repeated rows each get the same result.
    """
    closest = F.min(
        struct(-col("similarity"), "item_id", "start_word", "end_word", "similarity")
    )
    leaks = find_leaks(docs, benchmark, seeding, aligner).groupBy("doc")
    summary = leaks.agg(
        count_distinct(struct("item_id")).alias("n_items"), closest.alias("closest")
    )
    return (
        keyed(docs)
        .join(summary, "doc", "left")
        .select(
            doc_id(),
            isnotnull("closest").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("closest.similarity", lit(0.0)).alias("similarity"),
            "closest.item_id",
            "closest.start_word",
            "closest.end_word",
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig = SeedConfig(),
    aligner: Aligner = Aligner(),
) -> DataFrame:
    """The rows of `docs` in which `find_leaks` finds nothing."""
    return without(
        docs,
        materialize_to_parquet(
            find_leaks(docs, benchmark, seeding, aligner).select("doc").distinct()
        ),
    )


def _build_probes(
    items: DataFrame, seeding: SeedConfig, aligner: Aligner
) -> tuple[DataFrame, DataFrame]:
    """What is aligned, and for which items.

    The first table has each `probe` with its `words`, `seeds`, the places of `shared` ones, its `own_words` if it has
    boilerplate, and the least score that is `needed` of it. The second has its every `item`, with the `item_size`.
    """
    size = F.size("words")
    whole = materialize_to_parquet(
        seeds.with_shared_spans(items.drop("doc").dropDuplicates(["probe"]), seeding)
    )
    whole = whole.withColumn("needed", aligner.needed_score(size))
    stretches = (
        whole.select(
            col("probe").alias("whole"), "words", "seeds", "needed", inline("stretches")
        )
        .where(aligner.match * col("size") >= col("needed"))
        .withColumn("words", F.slice("words", col("first") + 1, col("size")))
        .withColumn(
            "seeds", F.slice("seeds", col("first") + 1, col("size") - seeding.short + 1)
        )
        .withColumn("probe", seeds.digest("words", "size"))
    )
    distinct = stretches.groupBy("probe").agg(
        *(F.min(name).alias(name) for name in ("words", "seeds", "needed"))
    )
    distinct = distinct.withColumns(
        {"shared": array(), "own_words": array(lit(seeds.NO_WORD))}
    )
    whole = whole.withColumn(
        "own_words", when(F.size("stretches") > 0, col("own_words"))
    ).drop("stretches")

    members = items.select("probe", col("doc").alias("item"), size.alias("item_size"))
    sharing = members.withColumnRenamed("probe", "whole").join(
        stretches.select("whole", "probe"), "whole"
    )
    return materialize_to_parquet(whole.unionByName(distinct)), materialize_to_parquet(
        members.unionByName(sharing.drop("whole"))
    )


def _find_candidate_passages(
    corpus: DataFrame, probes: DataFrame, seeding: SeedConfig, aligner: Aligner
) -> tuple[DataFrame, DataFrame]:
    """The passages of the corpus around the probes' keys, and those keys."""
    line_sizes = (
        probes.where(F.size("seeds") == 1).agg(collect_set(F.size("words"))).first()[0]
    )
    sizes = sorted({seeding.short, *line_sizes})
    common = seeds.find_common_seeds(corpus, probes, seeding, sizes)
    keys = materialize_to_parquet(
        seeds.build_probe_keys(
            seeds.with_seed_positions(probes, common, "common"), seeding
        )
    )
    filters = KeyFilter(keys, aligner.reach(col("size"))), KeyFilter(common, lit(1))
    return (
        materialize_to_parquet(
            seeds.extract_passages(corpus, *filters, seeding, sizes, line_sizes)
        ),
        keys,
    )


def _candidates(passages: DataFrame, keys: DataFrame) -> DataFrame:
    """Each `passage` and `probe` that share a key, with the `first_hit` and the `last_hit`."""
    hits = passages.select("passage", inline(arrays_zip("key", "at")))
    pairs = salted_join(
        hits, keys.drop("size"), ["key"], by=xxhash64("passage")
    ).groupBy("passage", "probe")
    return materialize_to_parquet(
        pairs.agg(F.min("at").alias("first_hit"), F.max("at").alias("last_hit"))
    )


def _align_candidates(
    candidates: DataFrame, passages: DataFrame, probes: DataFrame, aligner: Aligner
) -> DataFrame:
    """The candidates that are a copy of some item: `score`, `start`, `end`, and whether their own text `suffices`."""
    probes = probes.select(
        "probe", col("words").alias("probe_words"), "own_words", "needed"
    )
    pairs = salted_join(candidates, probes, ["probe"], by=xxhash64("passage"))

    # The alignment is marked as nondeterministic only so that the filter on its score does not compute it again.
    align = arrow_udf(
        aligner.align, "score long, start long, end long"
    ).asNondeterministic()
    reach = aligner.reach(F.size("probe_words"))
    enough = aligner.match * aligner.enough_words
    skipped = greatest(col("first_hit") - reach, lit(0))
    score = col("aligned.score")
    near_hits = F.slice("words", skipped + 1, col("last_hit") + reach - skipped)

    # Only where boilerplate may have made up a score is the passage aligned again, without it.
    is_doubtful = isnotnull("own_words") & (score < col("needed"))
    own_score = align(
        *(
            when(is_doubtful, words).otherwise(array())
            for words in (col("own_words"), near_hits)
        )
    )
    return (
        pairs.join(passages.select("passage", "words"), "passage")
        .withColumn("aligned", align("probe_words", near_hits))
        .where(score >= least("needed", lit(enough)))
        .withColumn("own", own_score)
        .withColumn("suffices", isnull("own_words") | (col("own.score") >= enough))
        .where(col("suffices") | (score >= col("needed")))
        .withColumns(
            {
                "start": skipped + col("aligned.start"),
                "end": skipped + col("aligned.end"),
            }
        )
        .select("passage", "probe", "aligned.score", "start", "end", "suffices")
    )
