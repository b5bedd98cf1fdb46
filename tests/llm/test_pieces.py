import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from cohortloom.llm import piece_lattice, queries
from cohortloom.llm.piece_model import MAX_WORD_CHARS, PieceModel
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, read_synthetic_rows, make_edge_case_rows
from tests.support import assert_rows, data_dir, get_query_plan


@pytest.fixture(scope="module")
def bpe() -> bytes:
    return queries.tokenizer_file(queries.PIECE_MODEL).read_bytes()


def build_unigram_model() -> bytes:
    """Build a serialized unigram model with synthetic pieces and scores and no byte fallback."""
    rng = random.Random(5)
    multichar_pieces = {
        "".join(rng.choices("▁abc", k=rng.randint(2, 5))) for _ in range(150)
    }
    pieces = [
        ("<unk>", 2),
        ("<s>", 3),
        ("</s>", 3),
        *[(p, 1) for p in [*"▁abc", *sorted(multichar_pieces)]],
    ]

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, piece_type: int) -> bytes:
        score = struct.pack("<f", -rng.randint(8, 80) / 8)
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + score
            + bytes([0x18, piece_type]),
        )

    return b"".join(encode_piece(*piece) for piece in pieces)


def assert_encoding_matches_library(spark, model_proto, rows):
    processor = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel(model_proto)
    encoded_df = piece_lattice.with_decoded(
        piece_lattice.encode(documents(spark, rows), model), model
    )
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_rows(
        encoded_df,
        [(doc_id, ids, processor.decode(ids) or "") for doc_id, ids in expected],
    )


def test_bpe_ids_match_sentencepiece_on_edge_cases_and_random_text(spark, bpe):
    processor = SentencePieceProcessor(model_proto=bpe)
    rng = random.Random(1)
    random_texts = [
        processor.decode(rng.choices(range(259, 32000), k=40)) for _ in range(150)
    ]
    runs = [f"x{char * length}y" for char in " =a-\n" for length in range(1, 40)]
    rows = list(
        enumerate(
            [*random_texts, *(text.replace(" ", "") for text in random_texts), *runs]
        )
    )
    assert_encoding_matches_library(spark, bpe, rows + make_edge_case_rows())


def test_unigram_ids_match_sentencepiece(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aabbcc  é漢", k=rng.randrange(60))) for _ in range(300)
    ]
    texts += ["ab" + "漢" * 3000 + "c", "".join(rng.choices("abc", k=5000))]
    assert_encoding_matches_library(
        spark, build_unigram_model(), list(enumerate(texts))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encoding_handles_empty_and_null_input(spark, bpe, rows):
    assert_encoding_matches_library(spark, bpe, rows)


def test_bpe_ids_match_sentencepiece_on_long_unbroken_runs(spark, bpe):
    random_word = "".join(random.Random(3).choices("aeinrst", k=5000))
    runs = [
        "a" * 300_000,
        "er" * 2000 + "😀" * 3000,
        "x" + " " * 3001 + "y",
        "то" * 700,
        random_word,
    ]
    runs += ["=" * length for length in range(MAX_WORD_CHARS - 2, MAX_WORD_CHARS + 2)]
    assert_encoding_matches_library(
        spark, bpe, list(enumerate([*runs, "\U00010400" * 2000]))
    )


def test_encoding_reuses_word_shuffle_exchange(spark):
    docs = documents(spark, enumerate(["ab c", "cab", "b a"]))
    encoded_df = piece_lattice.encode(docs, PieceModel(build_unigram_model()))
    encoded_df.collect()
    assert "ReusedExchange" in get_query_plan(encoded_df)
    assert (
        get_query_plan(encoded_df).partition("Initial Plan")[0].count("MapInArrow") == 2
    )


def test_decoding_handles_null_control_and_invalid_ids(spark, bpe):
    hello_ids = SentencePieceProcessor(model_proto=bpe).encode("Hello")
    lead_byte_id = 3 + 0xC3
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 99_999, None],
        [lead_byte_id],
    ]
    ids_df = create_local_dataframe(spark, zip(id_lists), "ids array<int>")
    assert_rows(
        piece_lattice.with_decoded(ids_df, PieceModel(bpe)).select("text"),
        zip([None, "", "Hello", "Hello ⁇  ⁇ ", "\ufffd"]),
    )


def test_bpe_ids_match_sentencepiece_on_synthetic_corpus(spark, bpe):
    processor = SentencePieceProcessor(model_proto=bpe)
    expected = [
        (n, processor.encode(text))
        for n, text in read_synthetic_rows("documents", "doc_id", "text")
    ]
    assert_rows(
        queries.sentence_pieces(spark, data_dir("sf0.001")),
        [(doc_id, ids, True, len(ids)) for doc_id, ids in expected],
    )
