import random
import struct

import pyarrow as pa
import pytest
import sentencepiece

from starloom.llm import pieces
from starloom.llm.piece_model import BPE, UNIGRAM, MemoDict
from starloom.llm.queries import document_tokens
from tests.llm import corpus
from tests.support.compare import collect_rows, read_table_rows


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec()


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, codec):
    actual = {
        row["doc_id"]: row for row in collect_rows(document_tokens(spark, sample_dir))
    }
    for row in read_table_rows(sample_dir, "documents"):
        ids = codec.model.processor.encode(row["text"])
        assert actual.pop(row["doc_id"]) == dict(
            doc_id=row["doc_id"], token_ids=ids, n_tokens=len(ids), round_trip=True
        )
    assert not actual


def test_random_text_encoding_and_decoding_match_sentencepiece(codec):
    rng = random.Random(0)
    processor = codec.model.processor
    edge_cases = [
        " ",
        "  ",
        " " * 15,
        "\n",
        "\r",
        "\t",
        "▁",
        "a",
        "=",
        "-",
        ".",
        "\x00",
        "𓀀",
        "<s>",
    ]
    fragment_pools = [list(codec.model.ids), edge_cases]
    sizes = [n % 12 for n in range(20_000)]
    texts = [
        "".join(
            rng.choice(rng.choice(fragment_pools)) * rng.randint(1, 3)
            for _ in range(size)
        )
        for size in sizes
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]
    ids_with_special_tokens = [[1, *row, 0, 2] for row in ids.to_pylist()[:500]]
    assert codec.decode(
        pa.array(ids_with_special_tokens)
    ).to_pylist() == processor.decode(ids_with_special_tokens)


def write_model(path, rng, model_type=UNIGRAM, user_defined=()):
    """Serialise a synthetic vocabulary as a SentencePiece model file and return a processor for it."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    vocab = sorted(
        {
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for _ in range(90)
        }
    )
    entries = [encode_field(1, b"<unk>") + b"\x18\x02"]
    for piece in [*vocab, "▁"]:
        entries.append(
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", -rng.randrange(999) / 64)
        )
    entries += [encode_field(1, piece.encode()) + b"\x18\x04" for piece in user_defined]
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, bytes([0x18, model_type]))
    )
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_user_defined_symbol_encoding_and_decoding_match_sentencepiece(tmp_path, kind):
    rng = random.Random(2)
    user_symbols = ["<m>", "<m>>", "▁<é>", "c<", *(["<x▁y>"] if kind == BPE else [])]
    processor = write_model(tmp_path / "model", rng, kind, user_symbols)
    fragments = [*"aabbcc  <>", "<m", "m>", "<m>", "<é>", "<x y>"]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(3000)]
    codec = pieces.Codec(str(tmp_path / "model"))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert set(ids.flatten().to_pylist()) >= set(processor.piece_to_id(user_symbols))
    assert codec.decode(ids).to_pylist() == [
        processor.decode(row) for row in ids.to_pylist()
    ]


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    rng = random.Random(1)
    processor = write_model(tmp_path / "model", rng)
    texts = ["".join(rng.choices("aaabbbccc  x\n", k=n % 40)) for n in range(2000)]
    assert pieces.Codec(str(tmp_path / "model")).encode(
        pa.array(texts)
    ).to_pylist() == processor.encode(texts)


def test_each_trie_node_is_visited_once():
    class CountingMemoDict(MemoDict):
        n_lookups = 0

        def __getitem__(self, key):
            self.n_lookups += 1
            return super().__getitem__(key)

    segmenter = pieces.Codec().segmenter
    words = [" inter", " internal", " international", " internet", " into"]
    segmenter.steps = CountingMemoDict(segmenter.steps.compute)
    list(segmenter.encode_sorted(words))
    assert segmenter.steps.n_lookups == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate(
            [*corpus.EDGE_CASE_TEXTS, "ab" * 100_000, corpus.generate_text(0, 100_000)]
        ),
        (None, "one"),
        (None, "one"),
    ]
    encoded = pieces.encode(
        corpus.with_extra_columns(corpus.make_documents_df(spark, rows), "Token_Ids")
    )
    actual = collect_rows(pieces.decode(encoded))
    corpus.assert_extra_columns_preserved(actual)
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    assert all(
        row["round_trip"] and (row["n_tokens"] > 0) == bool(row["text"])
        for row in actual
    )


def test_invalid_ids_and_bytes_are_replaced(spark):
    ids = spark.sql("SELECT array(-1, NULL, 99999, 258) AS token_ids")
    assert pieces.decode(ids).first().text == " ⁇ " * 3 + "\ufffd"
    assert (
        not pieces.encode(spark.sql("SELECT string(X'61FF') AS text"))
        .first()
        .round_trip
    )
