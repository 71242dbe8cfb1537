"""SentencePiece encoding and decoding (Kudo & Richardson 2018) using shared-prefix Viterbi.

Pieces never span a word boundary, so words are encoded independently. For each batch of texts, a task sorts the
distinct words and traverses their trie once, then assembles each text's token ids from the per-word results.
The encoding itself requires no shuffle.
"""

import os
import re
from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.batches import (
    with_kernel_columns,
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    repartition_if_small,
    slice_batches,
)
from starloom.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel, Segmenter

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger batches reuse more work across duplicate words and shared prefixes.
TRIE_BYTES = 8 << 20

SPACE, LINE_FEED = b" \n"


def encode(docs_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids`, `n_tokens` and `round_trip`. No BOS or EOS token is added.

    `round_trip` is true if the ids decode to exactly the original text. For a model with identity normalisation and
    byte fallback, it is false only for invalid UTF-8 and for U+2581, which every model treats as a space. The model
    must be unigram or BPE, and is loaded from the TOKENIZER_DIR directory by default.

    Null text produces null ids and a token count of zero; empty text produces an empty list. Texts are never
    truncated, and each row is encoded independently, including duplicates. The new columns overwrite any of the
    same name, and empty input returns an empty result.
    """
    output_schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_kernel_columns(
        repartition_if_small(docs_df),
        Codec(model_path).encode_and_check,
        output_schema,
        slice_bytes=TRIE_BYTES,
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `token_ids`, replacing the column with `text`.

    A null list produces null text. Null or out-of-vocabulary ids decode as the unknown piece, control pieces
    produce no output, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = Codec(model_path)
    input_exprs = ["cast(token_ids AS array<bigint>)"]
    return with_kernel_columns(
        encoded_df,
        lambda ids: [codec.decode(ids)],
        "text string",
        input_exprs,
        drop=["token_ids"],
    )


class Codec:
    """SentencePiece encoder and decoder. The serialized model is shipped to executors and parsed lazily there."""

    def __init__(self, model_path: str | None = None):
        with open(
            model_path or os.path.join(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL),
            "rb",
        ) as file:
            self.serialized = file.read()

    @cached_property
    def model(self) -> PieceModel:
        """The parsed vocabulary and model settings."""
        return PieceModel(self.serialized)

    @cached_property
    def segmenter(self) -> Segmenter:
        """The Viterbi segmenter, whose caches are reused for the lifetime of the task."""
        return Segmenter(self.model)

    @cached_property
    def surfaces(self) -> pa.Array:
        """Lookup table from token id to bytes, followed by a copy with the leading word boundary marker stripped."""
        stripped_surfaces = list(self.model.surfaces)
        for piece_id in self.model.ids.values():
            stripped_surfaces[piece_id] = stripped_surfaces[piece_id].removeprefix(b" ")
        return pa.array(self.model.surfaces + stripped_surfaces, pa.binary())

    def encode_and_check(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token ids and token count of each UTF-8 text, and whether it round-trips to the same bytes."""
        ids = self.encode(texts)
        decoded = [
            self.decode(batch["ids"])
            for batch in slice_batches([pa.record_batch({"ids": ids})], "ids")
        ]
        round_trip = pc.equal(
            pa.concat_arrays(decoded).cast(pa.binary()), texts.cast(pa.binary())
        ).fill_null(True)
        return [ids, ids.value_lengths().fill_null(0).cast(pa.int64()), round_trip]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as lists of token ids."""
        words, first_word_indices = self._marked_words(texts)
        sort_order = pc.sort_indices(words.dictionary)
        sorted_words = (
            word.decode()
            for word in words.dictionary.take(sort_order).to_numpy(zero_copy_only=False)
        )
        values, offsets = array("i"), array("i", [0])
        for word_ids in self.segmenter.encode_sorted(sorted_words):
            values.extend(word_ids)
            offsets.append(len(values))
        ids_by_rank = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(values))
        ids_by_word = ids_by_rank.take(pc.sort_indices(sort_order)).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(first_word_indices),
            ids_by_word.values,
            mask=texts.is_null(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts."""
        model = self.model
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(model.surfaces)),
            flat_ids,
            model.processor.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if model.adds_prefix:
            # Strip the word boundary marker from the first non-empty piece of each text.
            non_empty_indices = np.append(
                np.flatnonzero(pc.binary_length(self.surfaces).to_numpy()[flat_ids]),
                len(flat_ids),
            )
            first_indices = non_empty_indices[
                np.searchsorted(non_empty_indices, offsets[:-1])
            ]
            flat_ids[first_indices[first_indices < offsets[1:]]] += len(model.surfaces)
        pieces = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(flat_ids), mask=ids.is_null()
        )
        return _decode_utf8(pc.binary_join(pieces, b""))

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split texts, returning the words with their leading spaces and each text's first word index."""
        data, text_offsets = flatten_to_bytes(self._normalise(_decode_utf8(texts)))
        is_space = data == SPACE
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        if self.model.byte_ids and not any(
            "\n" in piece for piece in self.model.scores
        ):
            line_feeds = np.flatnonzero(data == LINE_FEED)
            is_word_start[line_feeds] = is_word_start[line_feeds + 1] = True
        if self.model.frozen:
            self._cut_out_frozen(data.tobytes(), text_offsets, is_word_start)
        word_offsets = np.flatnonzero(is_word_start)
        return binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
            word_offsets, text_offsets
        )

    def _cut_out_frozen(
        self, data: bytes, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> None:
        """Update `is_word_start` in place to make each frozen piece its own word, using leftmost-longest matching."""
        longest_first = sorted(self.model.frozen, key=len, reverse=True)
        pattern = re.compile(
            b"|".join(re.escape(piece.encode()) for piece in longest_first)
        )
        for start, end in pairwise(text_offsets.tolist()):
            for match in pattern.finditer(data, start, end):
                is_word_start[match.start() : match.end()] = False
                is_word_start[match.start()] = is_word_start[match.end()] = True

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self.model.rewrites_text:
            texts = pa.array(
                [
                    self.model.processor.normalize(text or "")
                    for text in texts.to_pylist()
                ],
                pa.string(),
            )
        elif self.model.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")


def _decode_utf8(data: pa.Array) -> pa.Array:
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value and value.decode(errors="replace") for value in data.to_pylist()],
            pa.string(),
        )
