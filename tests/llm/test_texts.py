import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.arrays import segment_unique, to_list_array
from cohortloom.llm.tasks import chunk_batches
from cohortloom.llm.texts import ALPHANUMERIC, TextBatch

TEXTS = st.lists(st.none() | st.text("aAb1 \n\t.é漢\x00", max_size=30), max_size=8)


def as_lists(words):
    return to_list_array(words.spellings.to_arrow(), words.offsets).to_pylist()


@given(TEXTS)
@settings(deadline=None)
def test_word_tokenization_matches_regex_reference(texts):
    batch = TextBatch.of(pa.array(["sliced off", *texts], pa.string())[1:])
    whitespace_tokens = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    alphanumeric_tokens = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts
    ]
    assert as_lists(batch.words()) == whitespace_tokens
    assert as_lists(batch.lowered().words(ALPHANUMERIC)) == alphanumeric_tokens
    assert batch.words().spaced().to_arrow().to_pylist() == [
        " ".join(words) for words in whitespace_tokens
    ]


@given(st.lists(st.text("ab\x00", max_size=20)))
@settings(deadline=None)
def test_hashes_are_equal_iff_texts_are_equal(texts):
    hashes = TextBatch.of(pa.array(texts, pa.string())).hashes().tolist()
    assert len(set(zip(texts, hashes))) == len(set(texts)) == len(set(hashes))


@given(st.lists(st.lists(st.integers(0, 3), max_size=5), max_size=6))
@settings(deadline=None)
def test_segment_unique_sorts_and_deduplicates_each_segment(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    offsets = np.cumsum([0, *map(len, segments)])
    assert to_list_array(*segment_unique(values, offsets)).to_pylist() == [
        sorted({*s}) for s in segments
    ]


def test_chunk_batches_splits_and_merges_without_dropping_rows():
    texts = ["x" * size for size in (500, 10, 10, 0, 90, 90, 90)] + [None]
    batches = [
        pa.record_batch({"text": pa.array(texts)[start : start + 3]})
        for start in (0, 3, 6)
    ]
    chunks = [chunk["text"].to_pylist() for chunk in chunk_batches(batches, limit=200)]
    assert chunks == [texts[:1], texts[1:5], texts[5:7], texts[7:]]
