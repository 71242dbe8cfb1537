"""Tokenize a batch of texts into flat arrays. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.batches import (
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.plans.steps import Sql

SPACE, TAB, CARRIAGE_RETURN = b" \t\r"

# An odd number with well-mixed bits, 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalise_whitespace(text: Sql) -> Sql:
    """Build SQL that collapses whitespace runs to one space and trims the text. Null becomes an empty string."""
    return (
        rf"trim(regexp_replace(coalesce({text}, ''), r'[ \t-\r]{{2,}}|[\t-\r]', ' '))"
    )


class TokenizedBatch:
    """Tokenized texts with batch-wide word indices. Text `t` spans the half-open range `[first[t], first[t + 1])`."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_to_bytes(texts, b" ")
        self._in_word = (self.data != SPACE) & (
            (self.data < TAB) | (self.data > CARRIAGE_RETURN)
        )
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A byte buffer of all words, each followed by one space, and the word offsets into that buffer."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = SPACE, True
        return data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(*self.spaced).dictionary_encode()

    @property
    def ids(self) -> np.ndarray:
        """The dictionary-encoded ID of each word. IDs are only comparable within this batch."""
        return self._encoded.indices.to_numpy()

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that does not cross a text boundary."""
        return concat_ranges(
            self.first[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each `[start, end)` span, joined by single spaces."""
        data, offsets = self.spaced
        buffer = data.tobytes()
        return [
            buffer[start:stop]
            for start, stop in zip(
                offsets[starts].tolist(), (offsets[ends] - 1).tolist()
            )
        ]

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Hashes are stable across batches.

        Only the entries at `windows(ngram_size)` are valid.
        """
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]
        hashes = word_hashes.copy()
        for offset in range(1, ngram_size):
            hashes *= HASH_MULTIPLIER
            hashes[:-offset] += word_hashes[offset:]
        return hashes

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one `[start, end)` span."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.diff(lengths_to_offsets(values)[self.first])
