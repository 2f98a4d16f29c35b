"""Batch encoding of text to token ids using the `tokenizers` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from authrisk.llm.batches import lengths_to_offsets

# Word cache capacity (about 35 bytes per entry), and the number of words joined into one string per tokenizer call.
_MEMO_WORDS = 2**21
_WORDS_PER_CALL = 256

# Delimiter between the joined words, used to split the resulting token ids back out by word.
_WORD_SEPARATOR = "~"

# Word-level caching requires these words to encode identically on their own and when joined by any ASCII whitespace.
_PROBE_WORDS = (
    "New",
    "York",
    "it",
    "'s",
    "1",
    "000",
    ",",
    ".",
    "e",
    "\u0301",
    "ΟΔΟΣ",
    "東",
    "京",
    _WORD_SEPARATOR,
    "a",
)
_ASCII_SPACES = " \t\n\v\f\r"


class Encoder:
    """Per-process tokenizer that does not add special tokens, truncate or pad.

    If the tokenizer splits on whitespace and discards it, a word's encoding is independent of its context. Each
    distinct word is then encoded once and cached, which is several times faster. Other tokenizers encode full texts.

    Args:
        definition: The contents of the tokenizer's JSON file.
        specials_as_text: Whether to treat special token strings in a document as ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._forget()
        self._divider = self._ids(_WORD_SEPARATOR)
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_WORDS])
        joined_encodings = (
            self._ids(space + space.join(_PROBE_WORDS) + space * 2)
            for space in _ASCII_SPACES
        )
        self.by_word = len(self._divider) == 1 and all(
            np.array_equal(ids, per_word_ids) for ids in joined_encodings
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text with `end_id` appended. Requires at least one text."""
        ids, offsets = (
            self._encode_words(texts) if self.by_word else self._encode_whole(texts)
        )
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding and storing any cache misses."""
        if len(self._words) > _MEMO_WORDS:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := distinct_words.filter(cache_indices < 0).cast(pa.string())):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            chunks = (
                misses.slice(start, _WORDS_PER_CALL)
                for start in range(0, len(misses), _WORDS_PER_CALL)
            )
            self._word_ids = pa.concat_arrays(
                [self._word_ids, *map(self._encode_apart, chunks)]
            )
            self._words = pa.concat_arrays([self._words, misses])
        return self._word_ids.take(cache_indices)

    def _encode_apart(self, words: pa.Array) -> pa.ListArray:
        ids = self._ids(
            f" {_WORD_SEPARATOR} ".join([*words.to_numpy(zero_copy_only=False), ""])
        )
        word_ends = np.flatnonzero(ids == self._divider[0])
        if len(word_ends) == len(words):
            ids = np.delete(ids, word_ends)
            offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        else:
            # A word contains the separator token, so fall back to encoding each word individually.
            ids, offsets = self._encode_whole(words)
        return pa.ListArray.from_arrays(offsets, ids)

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
