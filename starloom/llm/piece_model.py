"""Parse a SentencePiece model into pieces with transition scores, and run Viterbi over a trie of words.

In a unigram model, a piece's score is its log probability, independent of the previous piece. A BPE model has merge
ranks instead, which cannot be meaningfully summed. However, a sequence is the BPE encoding of a word if and only if
BPE reproduces each adjacent pair when encoding it in isolation (Berglund & van der Merwe 2023). Transitions therefore
score zero for such pairs and negative infinity otherwise, so the only reachable path is the model's own encoding.

User-defined pieces, such as chat template tokens, have no score of their own. A unigram model gives them a bonus
over all other pieces. In a BPE model they are *frozen*: split out of the text first and never merged.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import sentencepiece

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
USER_BONUS_PER_BYTE = 0.1
UNREACHABLE_SCORE = -math.inf

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TYPE, MODEL_TYPE = 3, 3
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


class MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        self[key] = value = self.compute(key)
        return value


class PieceModel:
    """A parsed SentencePiece model. Pieces are stored with a space in place of the word boundary marker."""

    def __init__(self, serialized: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        fields = list(_parse_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        self.kind = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        self.adds_prefix = bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True))
        self.rewrites_text = bool(
            normalizer_spec.get(CHARACTER_MAP)
            or normalizer_spec.get(REMOVE_EXTRA_WHITESPACES, True)
        )

        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        self.surfaces = []
        user_defined = set()
        for piece_id, entry in enumerate(
            value for field_number, value in fields if field_number == PIECES
        ):
            piece = self.processor.id_to_piece(piece_id).replace(
                WORD_BOUNDARY_MARKER, " "
            )
            piece_type = dict(_parse_protobuf_fields(entry)).get(PIECE_TYPE, NORMAL)
            within_word = " " not in piece.lstrip(" ")
            if piece_type == NORMAL and within_word:
                self.ids[piece], self.scores[piece] = (
                    piece_id,
                    self.processor.get_score(piece_id),
                )
                self.surfaces.append(piece.encode())
            elif piece_type == USER_DEFINED and (within_word or self.kind == BPE):
                self.ids[piece] = piece_id
                self.surfaces.append(piece.encode())
                user_defined.add(piece)
            elif piece_type == BYTE:
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
                self.byte_ids[self.surfaces[-1][0]] = piece_id
            elif piece_type in (UNKNOWN, CONTROL):
                self.surfaces.append(
                    UNKNOWN_TEXT.encode() if piece_type == UNKNOWN else b""
                )
            else:
                raise ValueError(
                    f"Pieces that are unused or span words are not supported: {piece!r}"
                )
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.frozen = user_defined if self.kind == BPE else set()
        self.scores |= {
            piece: USER_BONUS_PER_BYTE * (len(piece.encode()) - 1)
            for piece in user_defined - self.frozen
        }

    def ids_of(self, piece: str) -> tuple[int, ...]:
        """Return a piece's token ids. Unknown characters use byte fallback if available, otherwise the unknown id."""
        if piece in self.ids:
            return (self.ids[piece],)
        return (
            tuple(self.byte_ids[byte] for byte in piece.encode())
            if self.byte_ids
            else (self.processor.unk_id(),)
        )


class Segmenter:
    """Viterbi segmenter for one model. Its caches are populated lazily and bounded by the vocabulary."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.prefixes = {
            piece[:end] for piece in model.scores for end in range(1, len(piece) + 1)
        }
        self.steps, self.merges = MemoDict(self._step), MemoDict(self._merges)
        self.transitions = MemoDict(self._transitions)
        self.ids = MemoDict(model.ids_of)

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of the best segmentation of each word.

        Iterating over sorted words is a depth-first traversal of their trie. The stack holds the forward score and
        last piece of each node on the current path, so the prefix shared with the previous word is not recomputed.
        """
        steps = self.steps
        has_unique_path = self.model.kind == BPE
        prev_word = ""
        stack = [(0.0, "", "")]
        for word in words:
            if word in self.model.frozen:
                yield [self.model.ids[word]]
                continue
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del stack[common_prefix_len + 1 :]
            context, prev_word = stack[-1][2], word
            for next_char in word[common_prefix_len:]:
                context, candidates = steps[context + next_char]
                best_score = UNREACHABLE_SCORE
                best_piece = next_char
                for stack_offset, piece, transition_scores in candidates:
                    prev_node = stack[stack_offset]
                    if (
                        score := prev_node[0] + transition_scores[prev_node[1]]
                    ) > best_score:
                        best_score, best_piece = score, piece
                        if has_unique_path:
                            break
                stack.append((best_score, best_piece, context))
            yield self._backtrack(stack)

    def _backtrack(self, stack: list[tuple]) -> list[int]:
        ids, depth = [], len(stack) - 1
        while depth:
            piece = stack[depth][1]
            ids += reversed(self.ids[piece])
            depth -= len(piece)
        ids.reverse()
        if self.model.byte_ids:
            return ids
        unk_id = self.model.processor.unk_id()
        return [
            token_id
            for token_id, prev_id in zip(ids, [None, *ids])
            if not token_id == prev_id == unk_id
        ]

    def _step(self, tail: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix of `tail` that is a piece prefix, and the pieces ending `tail`, longest first."""
        suffixes = [tail[start:] for start in range(len(tail))]
        pieces = [
            suffix
            for suffix in suffixes
            if suffix in self.model.scores or len(suffix) == 1
        ]
        context = next((suffix for suffix in suffixes if suffix in self.prefixes), "")
        return context, [
            (-len(piece), piece, self.transitions[piece]) for piece in pieces
        ]

    def _transitions(self, piece: str) -> MemoDict:
        """Return the transition scores into `piece`, keyed by previous piece (empty at the start of a word)."""
        if self.model.kind == UNIGRAM:
            return MemoDict(
                lambda _: self.model.scores.get(piece, self.model.unknown_score)
            )
        if self.merges[piece][-1][0] != piece:
            return MemoDict(lambda _: UNREACHABLE_SCORE)
        return MemoDict(
            lambda prev_piece: (
                0.0
                if not prev_piece or self._stay_apart(prev_piece, piece)
                else UNREACHABLE_SCORE
            )
        )

    def _merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each stage of applying BPE to `piece`."""
        symbols, stages = list(piece), []
        while True:
            scores = [
                self.model.scores.get(left + right, UNREACHABLE_SCORE)
                for left, right in zip(symbols, symbols[1:])
            ]
            stages.append(
                (
                    symbols[0],
                    symbols[-1],
                    best_score := max(scores, default=UNREACHABLE_SCORE),
                )
            )
            if best_score == UNREACHABLE_SCORE:
                return stages
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return True if no BPE merge spans the two pieces. Merges are replayed by best score, leftmost on ties."""
        scores = self.model.scores
        left_stages = iter(self.merges[left])
        right_stages = iter(self.merges[right])
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_stages
        ), next(right_stages)
        while (
            not left_score
            < scores.get(left_symbol + right_symbol, UNREACHABLE_SCORE)
            >= right_score
        ):
            if left_score < right_score:
                right_symbol, _, right_score = next(right_stages)
            elif left_score > UNREACHABLE_SCORE:
                _, left_symbol, left_score = next(left_stages)
            else:
                return True
        return False


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) pairs from a protobuf message, for settings the library does not expose."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
