"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from authrisk.llm.batches import (
    split_batches_by_text_size,
    to_lowercase_code_points,
    is_letter,
)
from authrisk.llm.documents import sanitised_text

UNDETERMINED = "und"

# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class CharacterNgramConfig:
    """The features of a text: its lower-cased n-grams, with one space in place of everything between words.

    Attributes:
        longest: N-grams have from 1 to so many characters.
        bits: They are hashed to 2^`bits` features.
    """

    longest: int = 4
    bits: int = 18

    @property
    def width(self) -> int:
        """The number of features. The number itself marks a place where an n-gram would run past its text."""
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length of n-gram, the texts as compressed sparse rows: all features, and each row's bounds."""
        characters, bounds = to_lowercase_code_points(texts, is_letter)
        letters = characters != 0
        kept = letters | np.roll(letters, 1)
        kept[bounds] = True
        characters = characters[kept]
        bounds = np.cumsum(kept)[bounds] - 1

        hashes = np.zeros(len(characters) - 1, np.uint32)
        padded = np.pad(characters + 1, (0, self.longest))
        for extra in range(self.longest):
            hashes += padded[extra : extra + len(hashes)]
            hashes *= _MULTIPLIER
            features = (hashes >> (32 - self.bits)).astype(np.intp)
            for overhang in range(1, extra):
                features[np.maximum(bounds[1:] - overhang, bounds[:-1])] = self.width
            yield features, bounds


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier.

    Attributes:
        ngrams: Its features.
        languages: Its labels, sorted.
        log_priors: One for each language.
        log_probabilities: A row for each language and a column for each feature; 0 for features that none has shown.
        landmarks: For each language, the log probability of a feature that it has not shown, the mean one of all
            features, and the mean one of the longest n-grams of its own texts.
    """

    ngrams: CharacterNgramConfig
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    landmarks: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """The most probable `lang_pred` of each text, its posterior probability as `score`, and its `fit`.

        The posterior only compares languages, and is near 1 for any long text, even of random letters. The fit says
        whether the text looks like that language at all. It is the log likelihood per longest n-gram, on a scale on
        which arbitrary features have 0 and the language's own texts 1.
        """
        if not self.languages:
            return pa.array(
                [{"lang_pred": UNDETERMINED, "score": 0.0, "fit": 0.0}] * len(texts)
            )
        joint = np.tile(self.log_priors[:, None], len(texts))
        for features, bounds in self.ngrams.sparse_rows(texts):
            sums = [
                np.add.reduceat(row.take(features), bounds[:-1], dtype=float)
                for row in self.log_probabilities
            ]
            joint += sums
        best = joint.argmax(axis=0)
        posterior = 1 / np.exp(joint - joint.max(axis=0)).sum(axis=0)

        unshown, arbitrary, usual = self.landmarks[best].T
        complete = np.add.reduceat(
            features != self.ngrams.width, bounds[:-1], dtype=np.int64
        )
        known = np.add.reduceat(
            self.log_probabilities[0].take(features) != 0, bounds[:-1], dtype=np.int64
        )
        likelihood = (
            np.array(sums)[best, np.arange(len(texts))] + (complete - known) * unshown
        )
        span = complete * (usual - arbitrary)
        fit = np.divide(
            likelihood - complete * arbitrary,
            span,
            out=np.ones(len(texts)),
            where=span > 0,
        )

        has_letter = pc.match_substring_regex(texts, r"\pL")
        language = pc.if_else(
            has_letter, pa.array(self.languages).take(best), UNDETERMINED
        )
        numbers = (pc.if_else(has_letter, each, 0.0) for each in (posterior, fit))
        return pa.StructArray.from_arrays(
            [language, *numbers], ["lang_pred", "score", "fit"]
        )


def fit_language_model(
    labelled: DataFrame,
    ngrams: CharacterNgramConfig = CharacterNgramConfig(),
    smoothing: float = 0.1,
    most_languages: int = 256,
) -> LanguageModel:
    """Count the n-grams of every `text` that has a `lang`. Rows with a null in either teach nothing.

    Repeated rows each count, in the n-grams and in the priors.

    The model has 4 bytes for each feature and language, whatever the size of the corpus. As it is sent to every
    executor, more than `most_languages` labels are refused before anything is counted.
    """
    examples = labelled.dropna(subset=["text", "lang"]).select(
        sanitised_text().alias("text"), "lang"
    )
    documents = dict(examples.groupBy("lang").count().take(most_languages + 1))
    if len(documents) > most_languages:
        raise ValueError(f"there are more than {most_languages} languages")
    languages = sorted(documents)

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((2, ngrams.width + 1), np.int64))
        for batch in split_batches_by_text_size(batches):
            for language in batch["lang"].unique():
                shorter, longest = totals[languages.index(language.as_py())]
                rows = ngrams.sparse_rows(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for size, (features, _) in enumerate(rows, 1):
                    np.add.at(
                        longest if size == ngrams.longest else shorter, features, 1
                    )
        for row, (shorter, longest) in totals.items():
            seen = np.flatnonzero((shorter + longest)[:-1])
            columns = [
                row * len(shorter) + seen,
                (shorter + longest)[seen],
                longest[seen],
            ]
            yield pa.record_batch(columns, ["cell", "count", "longest"])

    by_cell = examples.mapInArrow(
        count_features, "cell long, count long, longest long"
    ).groupBy("cell")
    cells, *sums = (
        by_cell.agg(*(F.sum(name).cast("float") for name in ("count", "longest")))
        .toArrow()
        .columns
    )
    counts, longest = np.zeros((2, len(languages), ngrams.width + 1), np.float32)
    counts.flat[cells.to_numpy()], longest.flat[cells.to_numpy()] = (
        each.to_numpy() for each in sums
    )
    known = counts.any(axis=0)
    totals = (
        counts.sum(axis=1, keepdims=True, dtype=np.float64) + smoothing * known.sum()
    )
    smoothed = np.log(counts + smoothing) - np.log(totals).astype(np.float32)
    usual = (smoothed * longest).sum(axis=1, dtype=float) / np.maximum(
        longest.sum(axis=1, dtype=float), 1
    )
    landmarks = np.column_stack(
        [np.log(smoothing / totals), smoothed.mean(axis=1, dtype=float), usual]
    )
    shares = np.array(
        [documents[language] / sum(documents.values()) for language in languages]
    )
    return LanguageModel(ngrams, languages, np.log(shares), smoothed * known, landmarks)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For every row, from its whole text alone: `doc_id`, `lang_pred`, its probability as `score`, and its `fit`.

    A text that is null or has no letter is `und` with a score and fit of 0, as is every text under a model that had
    nothing to learn from. One that is too short for any longest n-gram has a fit of 1. Of equally probable languages,
    the first in sort order wins. Nothing is shuffled.
    """
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    least_score: float = 0.65,
    least_fit: float = 0.4,
) -> DataFrame:
    """The rows that are clearly in one of `languages`, by default any that the model knows, with that as their `lang`.

    A row needs both `least_score` and `least_fit`. A model that knows no language would reject every row, so that is
    an error unless there are none.
    """
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has a label to learn the languages from")
    wanted = set(model.languages if languages is None else languages) - {UNDETERMINED}
    rows = docs.select(
        struct("*").alias("row"), _predict_language(docs, model).alias("prediction")
    )
    language, score, fit = (
        col("prediction")[name] for name in ("lang_pred", "score", "fit")
    )
    accepted = rows.where(
        language.isin(sorted(wanted)) & (score >= least_score) & (fit >= least_fit)
    )
    return accepted.select(col("row").withField("lang", language).alias("row")).select(
        "row.*"
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    rest = replace(model, log_probabilities=None)

    @arrow_udf("lang_pred string, score double, fit double")
    def predict(texts: pa.Array) -> pa.Array:
        whole = replace(rest, log_probabilities=matrix.value)
        batches = [pa.record_batch([texts], ["text"])]
        return pa.concat_arrays(
            [
                whole.predict(batch["text"])
                for batch in split_batches_by_text_size(batches)
            ]
        )

    # It is marked as nondeterministic only so that a filter on the prediction does not compute it again.
    return predict.asNondeterministic()(sanitised_text())
