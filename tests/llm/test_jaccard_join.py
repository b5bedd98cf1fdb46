import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm import queries
from cohortloom.llm.components import connected_components
from cohortloom.llm.jaccard_join import (
    JaccardJoin,
    SimilarityConfig,
    drop_near_duplicates,
)
from cohortloom.llm.shingles import blocking_keys, shingle_sets
from cohortloom.llm.signature_tree import SignatureTree
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    documents,
    read_synthetic_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir


def reference_shingles(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def reference_similar_pairs(shingles_by_id, threshold):
    for (left, left_set), (right, right_set) in combinations(
        sorted(shingles_by_id.items()), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            yield left, right, overlap / len(left_set | right_set)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right, *_ in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_clusters(rows, similarity):
    shingles_by_id = {
        n: reference_shingles(text, similarity.words)
        for n, text in rows
        if n is not None
    }
    roots = reference_connected_components(
        shingles_by_id, reference_similar_pairs(shingles_by_id, similarity.fraction)
    )
    return [
        (n, len(reference_shingles(text, similarity.words)), roots.get(n))
        for n, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate texts derived from one another by small edits, all sharing the same footer."""
    rng = random.Random(seed)
    texts = [generate_text(n, rng.randrange(1, 80), 50).split() for n in range(25)]
    while len(texts) < 220:
        words = list(rng.choice([texts[0], texts[-1], rng.choice(texts)]))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_text(
                len(texts), rng.randrange(2)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [
        (n, " ".join([*text, "All rights are reserved here"]))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("similarity", "tile_weight"),
    [
        (SimilarityConfig(), 1 << 19),
        (SimilarityConfig(3, 0.9), 9000),
        (SimilarityConfig(1, 0.7), 40_000),
    ],
)
def test_clusters_and_pairs_match_brute_force(spark, similarity, tile_weight):
    rows = (
        generate_near_duplicates(tile_weight)
        + make_edge_case_rows()
        + [(2000, "ONE"), (2001, generate_text(99, 149_000))]
    )
    join = JaccardJoin(documents(spark, rows), similarity, tile_weight)
    assert_rows(join.classes(), reference_clusters(rows, similarity))
    representative_ids = {row.representative for row in join.membership().collect()} - {
        None
    }
    shingles_by_id = {
        n: reference_shingles(text, similarity.words)
        for n, text in rows
        if n in representative_ids
    }
    assert_rows(
        join.pairs(), reference_similar_pairs(shingles_by_id, similarity.fraction)
    )


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark, either_size):
    words = generate_text(1, 14).split()
    rows = [
        (n, " ".join(words[:length]))
        for n, length in [(1, 12), (2, 14), (3, 10), (4, 12)]
    ]
    rows += [(5, ""), (6, ""), (7, None), (None, rows[0][1])]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id"), zip([1, 3, 5, 6, 7, None]))


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().collect() == join.pairs().collect() == []


@pytest.mark.parametrize(
    "threshold", [Fraction(n, 30) for n in (6, 15, 20, 24, 27, 30)]
)
def test_similar_sets_always_share_a_blocking_key(threshold):
    texts = [generate_text(n, 1 + n % 25, 9) for n in range(300)] + [
        text for _, text in generate_near_duplicates(1)
    ]
    levels = np.random.default_rng(0).integers(0, 3, 1 << 20, np.uint8)
    keys, offsets = blocking_keys(*shingle_sets(pa.array(texts), 1), levels, threshold)
    keys = [set(doc_keys) for doc_keys in np.split(keys, offsets[1:-1])]
    pairs = list(
        reference_similar_pairs(
            {n: reference_shingles(text, 1) for n, text in enumerate(texts)}, threshold
        )
    )
    assert len(pairs) > 500 and all(
        keys[left] & keys[right] for left, right, _ in pairs
    )


def test_signature_tree_prunes_dissimilar_pairs_without_false_negatives():
    texts = [generate_text(n, 100) for n in range(300)] + [
        f"{generate_text(n, 100)} more" for n in range(5)
    ]
    tree = SignatureTree(*shingle_sets(pa.array(texts), 3))
    pairs = [
        sorted(pair)
        for batch in tree.candidates(Fraction(9, 10))
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [[n, 300 + n] for n in range(5)]


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, n) for n in range(50, 70)),
        (80, 80),
        (50, 99),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_clusters_match_brute_force_on_synthetic_corpus(spark):
    assert_rows(
        queries.near_duplicate_classes(spark, data_dir("sf0.001")),
        reference_clusters(
            read_synthetic_rows("documents", "doc_id", "text"), SimilarityConfig(3, 0.9)
        ),
    )
