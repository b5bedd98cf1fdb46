import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as given_examples
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.llm import byte_bpe, queries, simple8b
from cohortloom.llm.token_files import read_token_files, write_token_files
from cohortloom.llm.token_shard import ShardReader, write_shard
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, read_synthetic_rows, make_edge_case_rows
from tests.support import assert_rows, data_dir

FRAGMENTS = [
    *" \n\t\r'.,-1aZé漢😀\u00a0\u2003\u0085\x1c",
    "'s",
    "'ll",
    " the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(queries.tokenizer_file(queries.BYTE_BPE)))


@pytest.fixture(scope="module")
def tokenize():
    return byte_bpe.TextTokenizer.read(
        queries.tokenizer_file(queries.BYTE_BPE), end_id=2
    )


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def with_token_offsets(rows):
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    return [
        (doc_id, offset, len(ids), ids) for (doc_id, ids), offset in zip(rows, offsets)
    ]


@given_examples(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 300)), max_size=12)
)
@settings(deadline=None)
def test_simple8b_round_trips_arbitrary_values(runs):
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(0, 2**bits - 1, count, np.uint64, True) for bits, count in runs
    ]
    values = np.concatenate([np.zeros(0, np.uint64), *chunks]).view(np.int64)
    encoded = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(encoded.words, encoded.escapes), values)
    for block_index, word_offset in enumerate(encoded.block_words):
        decoded_suffix = simple8b.decode(encoded.words[word_offset:], encoded.escapes)
        assert np.array_equal(
            decoded_suffix, values[block_index * simple8b.BLOCK_VALUES :]
        )


def test_simple8b_packs_words_greedily():
    encoded = simple8b.encode(
        np.array([1, 2, 3, 32767, 40000, 5, 6, -100, *[0] * 120, 1 << 60])
    )
    assert encoded.words.tolist() == [
        4 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1,
        3 << 60 | 6 << 40 | 5 << 20 | 40000,
        0,
        15 << 60,
        1,
    ]
    assert encoded.escapes.tolist() == [-100, 1 << 60]


def test_shard_reader_reads_arbitrary_ranges():
    ids = [-n if n % 700 == 0 else n for n in range(5000)]
    batches = [([1], [ids[:1500]]), ([2], [[]]), ([3, 4], [ids[1500:1501], ids[1501:]])]
    sink = pa.BufferOutputStream()
    write_shard(
        sink, [(pa.array(d), pa.array(i, pa.list_(pa.int64()))) for d, i in batches]
    )
    buffer = sink.getvalue()
    reader = ShardReader(pa.BufferReader(buffer))
    for start, end in [
        (0, 0),
        (0, 5000),
        (1023, 1025),
        (1499, 2600),
        (1500, 1500),
        (5000, 5000),
    ]:
        assert reader.ids(start, end).tolist() == ids[start:end]
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(pa.BufferReader(buffer[:-1]))


@given_examples(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(library, tokenize, texts):
    expected = [reference_token_ids(library, text) for text in texts]
    assert tokenize(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_cache_does_not_change_token_ids(library, tokenize, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 10)
    for text in ["one two", "two three", "one"]:
        assert tokenize(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_edge_case_documents_round_trip_in_sorted_order(
    spark, library, tokenize, tmp_path
):
    write_token_files(
        documents(spark, make_edge_case_rows()), str(tmp_path), tokenize, shards=4
    )
    sorted_rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] or 0, row[1] or "")
    )
    expected = with_token_offsets(
        [(doc_id, reference_token_ids(library, text)) for doc_id, text in sorted_rows]
    )
    assert_rows(read_token_files(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), tokenize)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [])], [(1, [7, -100, 1 << 62]), (2, [0])]]
)
def test_pretokenized_ids_round_trip(spark, tmp_path, rows):
    write_token_files(
        create_local_dataframe(spark, rows, "doc_id int, ids array<bigint>"),
        str(tmp_path),
    )
    expected = with_token_offsets([(doc_id, ids or []) for doc_id, ids in rows])
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_token_files_match_reference_on_synthetic_corpus(spark, library):
    rows = [
        (n, reference_token_ids(library, text))
        for n, text in sorted(read_synthetic_rows("documents", "doc_id", "text"))
    ]
    assert_rows(
        queries.packed_token_ids(spark, data_dir("sf0.001")),
        [
            (*index_entry, zlib.crc32(np.array(ids, "<u4").tobytes()))
            for *index_entry, ids in with_token_offsets(rows)
        ],
    )
