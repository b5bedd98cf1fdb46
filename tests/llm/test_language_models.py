import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortloom.llm import queries
from cohortloom.llm.context_tree import code_lengths, split_corpus
from cohortloom.llm.unigram import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_synthetic_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for byte_pos in range(depth, len(data)):
        bits = f"{data[byte_pos]:08b}"
        for bit_pos in range(8):
            yield bits[:bit_pos], data[byte_pos - depth : byte_pos][::-1], int(
                bits[bit_pos]
            )


def reference_ctw_log_prob(events, depth, level=0):
    """Return the context tree weighting (CTW) log2 probability of (context, bit) events.

    Uses the textbook recursion with the sequential Krichevsky-Trofimov (KT) estimator.
    """
    bit_counts, kt_log_prob = [0, 0], 0.0
    for _, bit in events:
        kt_log_prob += math.log2((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
    if level == depth:
        return kt_log_prob
    children_log_prob = sum(
        reference_ctw_log_prob(
            [event for event in events if event[0][level] == byte], depth, level + 1
        )
        for byte in {context[level] for context, _ in events}
    )
    return (
        max(kt_log_prob, children_log_prob)
        + math.log2(1 + 2 ** -abs(kt_log_prob - children_log_prob))
        - 1
    )


def brute_force_bits(text, train_texts, depth):
    trees = {}
    for prefix, *event in (
        step
        for train_text in train_texts
        for step in get_bit_contexts(train_text, depth)
    ):
        trees.setdefault(prefix, []).append(event)
    return sum(
        reference_ctw_log_prob(events := trees.get(prefix, []), depth)
        - reference_ctw_log_prob([*events, event], depth)
        for prefix, *event in get_bit_contexts(text, depth)
    )


def brute_force_unigrams(rows, is_training):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


@pytest.mark.parametrize("depth", [0, 3, 6])
def test_code_lengths_match_reference_ctw(spark, depth):
    train_texts = [
        "abracadabra abracadabra",
        "abracadabra abracadabra",
        "a cab, a bar",
        "",
        "é",
    ]
    rows = list(
        enumerate([*train_texts, "abra cadabra", "zebra", *EDGE_CASE_TEXTS[:6]])
    )
    corpus = split_corpus(documents(spark, rows), F.col("doc_id") < len(train_texts))
    assert_rows(
        code_lengths(corpus, depth).select("doc_id", "n_bytes", "bits"),
        [
            (n, len((t or "").encode()) + 1, brute_force_bits(t, train_texts, depth))
            for n, t in rows
        ],
    )


def test_unigram_scores_and_normalized_code_lengths_handle_edge_cases(spark):
    rows = [
        (1, "Bade  fi\n"),
        (3, "bade fi"),
        (5, generate_text(1, 50)),
        (7, "qq xz wv yq"),
    ]
    rows += make_edge_case_rows(1001)
    corpus = split_corpus(documents(spark, rows), F.col("doc_id") % 2 == 0)
    assert_rows(
        unigram_scores(corpus).select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "score"
        ),
        brute_force_unigrams(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        ),
    )
    lengths = code_lengths(corpus, fold=True).collect()
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in lengths}
    assert len({row.row for row in lengths}) == len(rows)
    assert (
        bits_per_byte[1] == bits_per_byte[3]
        and bits_per_byte[5] < 2
        and bits_per_byte[7] > 8
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "abc")]])
def test_untrained_model_uses_eight_bits_per_byte(spark, rows):
    corpus = split_corpus(documents(spark, rows), F.lit(False))
    assert_rows(code_lengths(corpus, 1).select("bits_per_byte"), [(8.0,)] * len(rows))
    assert_rows(
        unigram_scores(corpus).select("n_known", "score"), [(0, 0.0)] * len(rows)
    )


def test_scores_on_synthetic_corpus(spark):
    scores = queries.language_model_scores(spark, data_dir("sf0.001")).collect()
    assert_rows(
        [
            (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
            for r in scores
        ],
        brute_force_unigrams(
            read_synthetic_rows("documents", "doc_id", "text"),
            lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1,
        ),
    )
    held_out = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert held_out[len(held_out) // 2] < 3 and all(row.score < 0 for row in scores)


def test_outperforms_unigram_baseline_on_held_out_texts(spark):
    scores = (
        queries.language_model_scores(spark, data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.score for row in scores) > sum(row.base_score for row in scores)
    assert sum(row.score > row.base_score for row in scores) > len(scores) / 2
