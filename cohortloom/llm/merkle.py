"""Merkle tree document fingerprints, built and compared using only built-in Spark functions.

The leaves are paragraphs (the lines of a text). A section ends after a blank paragraph or one whose
digest falls in a fixed eighth of the hash space. With this content-defined chunking, an edit leaves
the other sections unchanged even if it shifts them. The root hashes the sections, so two texts are
equal if and only if their roots are; otherwise, only the differing sections need to be compared.

A tree has ``root``, ``size`` and ``sections``; a section has ``digest``, ``number`` and
``paragraphs``; a paragraph has ``digest``, ``number`` and ``size``. Numbers are zero-based within
the text, and sizes are in code points plus one per line ending. Digests are hex-encoded SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.expressions import let

_SECTION_BOUNDARY_THRESHOLD = "2"


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and Merkle ``tree``, which suffice for later change detection."""
    return docs.select("doc_id", merkle_tree(F.col("text")).alias("tree"))


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two outputs of ``compute_fingerprints`` by ``doc_id``, for example from two crawls.

    ``change_type`` is ``inserted``, ``deleted``, ``updated`` or ``unchanged``. ``removed`` and
    ``added`` list old and new paragraph numbers; they and ``likeness`` are null unless both
    versions exist. If several rows share an id, including null, the one with the lowest root is used.
    """
    old_tree, new_tree = F.col("old"), F.col("new")
    combined = old.select("doc_id", F.col("tree").alias("old")).unionByName(
        new.select("doc_id", F.col("tree").alias("new")), allowMissingColumns=True
    )
    tree_aggs = [F.min_by(side, f"{side}.root").alias(side) for side in ("old", "new")]
    change_type = (
        F.when(old_tree.isNull(), "inserted")
        .when(new_tree.isNull(), "deleted")
        .when(old_tree["root"] == new_tree["root"], "unchanged")
        .otherwise("updated")
    )
    diff_columns = {
        "removed": edits(old_tree, new_tree)["number"],
        "added": edits(new_tree, old_tree)["number"],
        "likeness": tree_similarity(old_tree, new_tree),
    }
    return (
        combined.groupBy("doc_id")
        .agg(*tree_aggs)
        .withColumns({"change_type": change_type, **diff_columns})
        .drop("old", "new")
    )


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text. Null is treated as empty text, with one empty paragraph."""

    def build_paragraph(line: Column, index: Column) -> Column:
        return F.struct(
            _digest("paragraph", line).alias("digest"),
            index.alias("number"),
            (F.length(line) + 1).alias("size"),
        )

    def is_section_end(leaves: Column, index: Column) -> Column:
        return (leaves[index]["digest"] < _SECTION_BOUNDARY_THRESHOLD) | (
            leaves[index]["size"] == 1
        )

    def build_section(leaves: Column, index: Column) -> Column:
        return F.struct(
            _digest("section", F.array_join(leaves["digest"], "")).alias("digest"),
            index.alias("number"),
            leaves.alias("paragraphs"),
        )

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _digest("root", F.array_join(sections["digest"], "")).alias("root"),
            (F.length(text).cast("bigint") + 1).alias("size"),
            sections.alias("sections"),
        )

    text = F.coalesce(text.cast("string"), F.lit(""))
    paragraphs = F.transform(F.split(text, "\n"), build_paragraph)
    return let(
        F.transform(_split_into_runs(paragraphs, is_section_end), build_section),
        build_tree,
    )


def edits(tree: Column, other: Column) -> Column:
    """Return the paragraphs of ``tree`` that are missing from ``other``, in document order.

    Identical subtrees are skipped. A paragraph that only moved is not an edit. If a paragraph
    occurs more often than in ``other``, its later occurrences count as edits.
    """
    unmatched_sections = _unmatched_nodes(tree["sections"], other["sections"]["digest"])
    other_unmatched = _unmatched_nodes(other["sections"], tree["sections"]["digest"])
    changed = _unmatched_nodes(
        F.flatten(unmatched_sections["paragraphs"]),
        F.flatten(other_unmatched["paragraphs"])["digest"],
    )
    sorted_edits = F.array_sort(
        changed, lambda left, right: left["number"] - right["number"]
    )
    return F.when(tree["root"] == other["root"], F.array()).otherwise(sorted_edits)


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the fraction of both texts' characters that are in shared paragraphs, from 0 to 1."""
    unmatched_size = F.aggregate(
        edits(tree, other)["size"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return 2 * (tree["size"] - unmatched_size) / (tree["size"] + other["size"])


def _digest(level: str, content: Column) -> Column:
    """Hash content with a level prefix for domain separation, so text cannot forge an inner node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _split_into_runs(
    items: Column, is_run_end: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs ending at its last item and wherever ``is_run_end(items, index)``."""

    def split(bound_items: Column) -> Column:
        indices = F.transform(bound_items, lambda _, index: index)
        end_indices = F.filter(
            indices,
            lambda index: (index == F.size(bound_items) - 1)
            | is_run_end(bound_items, index),
        )
        return let(end_indices, lambda ends: _slice_at_ends(bound_items, ends))

    return let(items, split)


def _slice_at_ends(items: Column, end_indices: Column) -> Column:
    def slice_run(last: Column, run_index: Column) -> Column:
        first = F.coalesce(F.get(end_indices, run_index - 1) + 1, F.lit(0))
        return F.slice(items, first + 1, last - first + 1)

    return F.transform(end_indices, slice_run)


def _unmatched_nodes(nodes: Column, digests: Column) -> Column:
    """Return the multiset difference of ``nodes`` and ``digests``, in near-linear time by sorting."""

    def is_group_end(entries: Column, index: Column) -> Column:
        return entries[index]["digest"] != F.get(entries, index + 1)["digest"]

    def drop_matched(indices: Column) -> Column:
        num_removals = F.size(F.filter(indices, lambda index: index < 0))
        return F.slice(indices, 2 * num_removals + 1, F.size(indices))

    def build_entry(digest: Column, index: Column) -> Column:
        return F.struct(digest.alias("digest"), index.alias("at"))

    def find_unmatched(bound_nodes: Column) -> Column:
        removals = F.transform(digests, lambda digest: build_entry(digest, F.lit(-1)))
        entries = F.sort_array(
            F.concat(F.transform(bound_nodes["digest"], build_entry), removals)
        )
        indices = F.transform(
            _split_into_runs(entries, is_group_end),
            lambda group: drop_matched(group["at"]),
        )
        return F.transform(F.flatten(indices), lambda index: bound_nodes[index])

    return let(nodes, find_unmatched)
