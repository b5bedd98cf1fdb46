import random
import re
from hashlib import sha256

import pytest

from cohortloom.llm import queries
from cohortloom.llm.contamination import detect_contamination, drop_contaminated
from cohortloom.llm.phrase_index import PhraseIndex, SearchConfig
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    documents,
    read_synthetic_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window=13, slop=0):
    phrases = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            phrases.setdefault(words[i], []).append((item_id, words[i : i + window]))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases.get(word, []):
                candidates = enumerate(words[start : start + len(phrase) + slop], start)
                positions = [
                    next((i for i, w in candidates if w == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), is_contaminated


@pytest.mark.parametrize(
    "search",
    [SearchConfig(4), SearchConfig(5, slop=2), SearchConfig(3, block_bytes=150)],
)
def test_contamination_matches_brute_force_on_small_vocabulary(spark, search):
    rng = random.Random(1)
    rows = [
        (n, generate_text(n, rng.randrange(90), 7)) for n in range(120)
    ] + make_edge_case_rows()
    items = [(n, generate_text(-n, rng.randint(3, 9), 7)) for n in range(1, 12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (23, "TWO, three"),
        (None, "id"),
    ]
    index = PhraseIndex.build(documents(spark, rows))
    assert_rows(
        detect_contamination(index, make_benchmark_df(spark, items), search),
        brute_force_contamination(rows, items, search.window, search.slop),
    )


def test_saved_index_finds_exact_and_near_matches_within_documents(spark, tmp_path):
    rows = [(1, "x A, b c d y a b"), (2, "c d a b so c"), (3, "a b c a b c")]
    PhraseIndex.build(documents(spark, rows, 1), str(tmp_path / "index"))
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    passages = index.search(
        make_benchmark_df(spark, [(7, "a b c d")]), SearchConfig(3, slop=1)
    )
    assert_rows(
        passages.select("doc_id", "item_id", "first_word", "end_word", "gaps"),
        [(1, 7, 1, 5, 0), (2, 7, 2, 6, 1), (3, 7, 0, 3, 0), (3, 7, 3, 6, 0)],
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark, either_size):
    item = generate_text(1, 13)
    rows = [
        (1, f"{generate_text(2, 247)} {item}"),
        (2, f"{generate_text(2, 248)} {item}"),
        (None, item),
        (3, None),
    ]
    docs = documents(spark, rows)
    decontaminated_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert decontaminated_df.columns == docs.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), rows[1:])


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [])]
)
def test_handles_empty_input(spark, rows, items):
    index = PhraseIndex.build(documents(spark, rows))
    assert_rows(
        detect_contamination(index, make_benchmark_df(spark, items)),
        brute_force_contamination(rows, items),
    )


def test_overlap_matches_brute_force_on_synthetic_corpus(spark):
    rows = read_synthetic_rows("documents", "doc_id", "text")
    items = read_synthetic_rows("benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in brute_force_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, data_dir("sf0.001")), expected)
