"""NumPy helpers for text in Arrow batches: code points, word tokenisation and hashing."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CODE_POINT_BITS = 21


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**18
) -> Iterator[pa.RecordBatch]:
    """Split batches so each is under `max_bytes`, excluding its last `text`. This bounds intermediate array sizes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64
        starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `min_rows` rows. The last may be smaller, but never empty."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, e.g. [0, 1, 0, 1, 2] for lengths [2, 3]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_letter(character: str) -> bool:
    """Check whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Check whether a character is a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def is_not_space(character: str) -> bool:
    """Check whether a character is not whitespace."""
    return not character.isspace()


def to_lowercase_code_points(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a flat array of character codes, and return it with the text offsets.

    Each code is the lowercase code point plus 1, or 0 outside words. A 0 precedes each text and terminates the array.
    """
    code_points = np.frombuffer(
        " ".join(["", *_to_strings(texts), ""]).encode("utf-32-le"), np.uint32
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint32)
    lookup[distinct] = [
        ord(char.lower()[0]) + 1 if is_word_char(char) else 0
        for char in map(chr, distinct)
    ]
    lengths = pc.utf8_length(texts).to_numpy()
    return lookup.take(code_points), lengths_to_offsets(lengths + 1)


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Words:
    """The lowercased words of a batch of texts, in order.

    Attributes:
        hashes: A 64-bit hash of each word.
        rows: The row index of the text containing each word.
        starts: Each word's start offset within its text, in code points.
        ends: Each word's exclusive end offset.
        bounds: The index of each text's first word, followed by the total word count.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_char: Callable[[str], bool]) -> "Words":
        """Tokenise texts into maximal runs of characters that satisfy `is_word_char`."""
        char_codes, text_offsets = to_lowercase_code_points(texts, is_word_char)
        word_mask = char_codes != 0
        boundaries = run_starts(word_mask)
        starts, ends = boundaries[1::2], boundaries[2::2]
        packed = (
            positions_within_segments(ends - starts).view(np.uint64) << _CODE_POINT_BITS
            | char_codes[word_mask]
        )
        hashes = mix64(
            np.add.reduceat(mix64(packed), lengths_to_offsets(ends - starts)[:-1])
        )
        bounds = np.searchsorted(starts, text_offsets)
        rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
        text_starts = text_offsets[rows] + 1
        return cls(hashes, rows, starts - text_starts, ends - text_starts, bounds)

    def line_starts(self, texts: pa.Array, separator: str) -> np.ndarray:
        """Return the index of each line's first word, splitting the original `texts` on the regex `separator`."""
        is_line_start = np.zeros(len(self.hashes) + 1, bool)
        is_line_start[self.bounds] = True
        for text, start, end in zip(_to_strings(texts), self.bounds, self.bounds[1:]):
            line_breaks = [match.end() for match in re.finditer(separator, text)]
            is_line_start[
                start + np.searchsorted(self.starts[start:end], line_breaks)
            ] = True
        return np.flatnonzero(is_line_start[:-1])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[self.rows + 1] - np.arange(len(self.rows))

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        padded = np.pad(self.hashes, (0, size))
        ngrams = self.hashes.copy()
        for offset in range(1, size):
            ngrams *= GOLDEN_RATIO_64
            ngrams += padded[offset : offset + len(ngrams)] * (remaining > offset)
        return mix64(ngrams)
