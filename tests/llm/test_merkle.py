import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from cohortloom.llm.merkle import (
    compare_versions,
    edits,
    compute_fingerprints,
    tree_similarity,
    merkle_tree,
)
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_query_plan


def reference_merkle_root(text):
    def digest(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += digest("paragraph", line)
        if not line or digest("paragraph", line)[0] in "01":
            sections.append("")
    return digest(
        "root", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def compare_text_pairs(spark, pairs):
    pairs_df = create_local_dataframe(
        spark, pairs, "one string, other string"
    ).repartition(2)
    trees_df = pairs_df.withColumns(
        {f"{name}_tree": merkle_tree(F.col(name)) for name in pairs_df.columns}
    )
    tree_cols = F.col("one_tree"), F.col("other_tree")
    return trees_df.withColumns(
        {"edits": edits(*tree_cols)["number"], "likeness": tree_similarity(*tree_cols)}
    )


def test_roots_match_reference_implementation(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 60_000).replace(" ", "\n")),
        (2, "a\n\nb\n"),
        (3, "a\nb"),
    ]
    roots_df = documents(spark, rows).select(
        "doc_id", merkle_tree(F.col("text"))["root"]
    )
    assert_rows(
        roots_df, [(doc_id, reference_merkle_root(text)) for doc_id, text in rows]
    )
    assert len({reference_merkle_root(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )
    assert "Python" not in get_query_plan(roots_df)


def test_locates_edits_and_preserves_other_section_digests(spark):
    lines = [generate_text(n, 5) for n in range(400)]
    edited_lines = ["a new first line", *lines[:200], "rewritten", *lines[201:]]
    row = compare_text_pairs(
        spark, [("\n".join(edited_lines), "\n".join(lines))]
    ).first()
    original_digests = {section.digest for section in row.other_tree.sections}
    assert row.edits == [0, 201] and len(original_digests) > 30
    assert (
        sum(section.digest not in original_digests for section in row.one_tree.sections)
        <= 4
    )


def test_similarity_is_length_weighted_paragraph_overlap(spark):
    rng = random.Random(1)
    lines = ["", "a", "bb", "ccc", "😀 dd", *(generate_text(n, 2) for n in range(9))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(60)]
    pairs = [
        *zip(texts, texts[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, ""),
        ("x\n" * 30_000, "x"),
    ]

    def reference_similarity(left, right):
        left, right = left or "", right or ""
        common = Counter(left.split("\n")) & Counter(right.split("\n"))
        return (
            2
            * sum(len(line) + 1 for line in common.elements())
            / (len(left + right) + 2)
        )

    assert_rows(
        compare_text_pairs(spark, pairs).select("one", "other", "likeness"),
        [(*pair, reference_similarity(*pair)) for pair in pairs],
    )
    assert compare_text_pairs(spark, []).collect() == []


def test_compares_crawl_versions_using_only_fingerprints(spark):
    old_rows = [(1, "a\nb\nc"), (2, "same"), (2, "same"), (3, "gone"), (None, None)]
    new_rows = [(1, "x\na\nc"), (2, "same"), (4, "new"), (None, "")]
    assert_rows(
        compare_versions(
            *(
                compute_fingerprints(documents(spark, rows))
                for rows in (old_rows, new_rows)
            )
        ),
        [
            (1, "updated", [1], [0], 2 / 3),
            (2, "unchanged", [], [], 1.0),
            (3, "deleted", None, None, None),
            (4, "inserted", None, None, None),
            (None, "unchanged", [], [], 1.0),
        ],
    )
