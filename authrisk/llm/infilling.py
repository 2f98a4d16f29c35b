"""Fill-in-the-middle (FIM) transformation for training models on infilling (Bavarian et al., 2022).

Each text is split into a prefix, middle and suffix, then reordered with the middle last and a sentinel before each part:

* psm: `<P>`prefix`<S>`suffix`<M>`middle
* spm: `<S>`suffix`<P>`prefix`<M>`middle
* plain: the original text, unchanged
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from authrisk.llm.batches import lengths_to_offsets, split_batches_by_text_size
from authrisk.llm.documents import sanitised_text
from authrisk.llm.skip_list import SkipList

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Takes two arrays of adjacent code points and returns a mask of the pairs that may be split.
BoundaryFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def between_tokens(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Allow splits between tokens, where a token is a run of ASCII letters or any other single code point."""
    return ((before | 0x20) - ord("a") >= 26) | ((after | 0x20) - ord("a") >= 26)


def between_characters(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Allow splits between any two code points, so the middle may start or end inside a word."""
    return np.ones(len(after), bool)


def between_lines(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Allow splits only after a line feed."""
    return before == ord("\n")


@dataclass(frozen=True)
class Sentinels:
    """Sentinel strings that mark the start of the prefix, suffix and middle.

    No sentinel may contain another or end with a proper prefix of any sentinel. This keeps the transformation
    reversible, because concatenating a sentinel with a part can never form a second sentinel by accident.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        has_nested = any(
            sentinel in other for sentinel, other in permutations(self.all(), 2)
        )
        pairs = product(self.all(), repeat=2)
        if has_nested or any(
            sentinel.endswith(other[:size])
            for sentinel, other in pairs
            for size in range(1, len(other))
        ):
            raise ValueError(f"sentinels must differ and must not overlap, got {self}")

    def all(self) -> tuple[str, str, str]:
        """Return the prefix, suffix and middle sentinels, in that order."""
        return self.prefix, self.suffix, self.middle


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the FIM transformation.

    Attributes:
        seed: Combined with the document id to determine split points and format. Use a different seed per epoch.
        rearranged_percent: Percentage of documents to transform.
        spm_percent: Percentage of transformed documents that use the suffix-first (SPM) format.
        boundaries: Function that identifies valid split points.
        sentinels: Marker strings inserted before each part.
    """

    seed: int = 1
    rearranged_percent: int = 90
    spm_percent: int = 20
    boundaries: BoundaryFunction = between_tokens
    sentinels: Sentinels = Sentinels()


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to each row.

    Returns `doc_id`, `n` (the number of units between split boundaries), `form`, `prefix_chars`, `middle_chars` and
    the transformed `text`.

    All randomness comes from the first four 32-bit words of the SHA-256 of `<seed>:<doc_id>`. The first two, modulo
    n + 1, are the ranks of the split points, which a skip list converts to code point offsets. The other two select
    the format. The result is therefore independent of partitioning and retries, and no shuffle is needed.

    Texts that are null, empty or contain a sentinel stay plain, and both length columns are null for plain texts. Equal
    split points produce an empty middle. A null id is hashed as an empty string. Duplicate rows get the same result.
    """
    digest = sha2(concat_ws("", lit(f"{config.seed}:"), "doc_id"), 256)
    hash_cols = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}")
        for i in range(4)
    )

    @arrow_udf("n long, first long, second long")
    def find_split_points(texts: pa.Array, h1: pa.Array, h2: pa.Array) -> pa.Array:
        batches = split_batches_by_text_size(
            [pa.record_batch([texts, h1, h2], ["text", "h1", "h2"])], 2**20
        )
        return pa.concat_arrays(
            [_compute_split_offsets(batch, config.boundaries) for batch in batches]
        )

    text = col("text")
    middle_start = col("cuts.first")
    middle_end = col("cuts.second")
    is_plain = (text == "") | (col("h3") % 100 >= config.rearranged_percent)
    for sentinel in config.sentinels.all():
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(col("h4") % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )

    parts = (
        substr(text, lit(1), middle_start),
        substr(text, middle_end + 1),
        substr(text, middle_start + 1, middle_end - middle_start),
    )
    prefix, suffix, middle = map(concat, map(lit, config.sentinels.all()), parts)
    is_fim = col("form") != PLAIN
    return (
        docs.select("doc_id", sanitised_text().alias("text"), *hash_cols)
        .withColumns({"cuts": find_split_points("text", "h1", "h2"), "form": form})
        .select(
            "doc_id",
            "cuts.n",
            "form",
            when(is_fim, middle_start).alias("prefix_chars"),
            when(is_fim, middle_end - middle_start).alias("middle_chars"),
            when(~is_fim, text)
            .when(col("form") == PSM, concat(prefix, suffix, middle))
            .otherwise(concat(suffix, prefix, middle))
            .alias("text"),
        )
    )


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the `text` and `form` columns returned by `fill_in_middle`."""

    def extract_parts(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column, Column]:
        head, middle = (
            substring_index(text, sentinels.middle, side) for side in (1, -1)
        )
        first_part, second_part = (
            substring_index(head, second_sentinel, side) for side in (1, -1)
        )
        return substr(first_part, lit(len(first_sentinel) + 1)), middle, second_part

    return (
        when(form == PSM, concat(*extract_parts(sentinels.prefix, sentinels.suffix)))
        .when(
            form == SPM,
            concat(*reversed(extract_parts(sentinels.suffix, sentinels.prefix))),
        )
        .otherwise(text)
    )


def _compute_split_offsets(
    batch: pa.RecordBatch, boundary_func: BoundaryFunction
) -> pa.StructArray:
    """Return each text's unit count `n` and its `first` and `second` split offsets, using one skip list per batch."""
    texts = batch["text"]
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    text_bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = boundary_func(code_points[:-1], code_points[1:])
    is_boundary[text_bounds] = True
    boundary_offsets = np.flatnonzero(is_boundary)
    unit_bounds = np.searchsorted(boundary_offsets, text_bounds)

    unit_counts = np.diff(unit_bounds)
    ranks = (
        np.sort(
            [
                batch[hash_col].to_numpy() % (unit_counts + 1)
                for hash_col in ("h1", "h2")
            ],
            axis=0,
        )
        + unit_bounds[:-1]
    )
    offsets = (
        SkipList(np.diff(boundary_offsets)).offsets(ranks.ravel()).reshape(ranks.shape)
        - text_bounds[:-1]
    )
    return pa.StructArray.from_arrays([unit_counts, *offsets], ["n", "first", "second"])
