"""Graph traversals over the concept relationships of the latest release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.frames import union_all
from cohortloom.operators.graph import resolve_terminal_nodes, transitive_closure
from cohortloom.sources.schemas import VOCABULARY_SCHEMAS
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source, open_tables
from cohortloom.vocabulary.lines import filter_latest_release, parse_typed_rows

REBUILT_CLOSURE = "concept_ancestor_rebuilt"

# Relationship types, each directed from concept_id_1 to concept_id_2.
IS_A = "Is a"
MAPS_TO = "Maps to"
REPLACED_BY = "Concept replaced by"


def get_hierarchy_for_root(lines: DataFrame, root: int | None) -> DataFrame:
    """Parse only the ``concept_ancestor`` lines whose text contains ``root`` as a substring."""
    return parse_typed_rows(
        lines, "concept_ancestor", only=F.col("line_text").contains(str(root))
    )


def get_valid_edges(lines: DataFrame, relationship: str) -> DataFrame:
    """Return the non-deprecated relationships of one type as ``source`` to ``target`` edges."""
    edges = parse_typed_rows(
        lines, "concept_relationship", F.col("line_text").contains(relationship)
    )
    is_valid_edge = (F.col("relationship_id") == relationship) & F.col(
        "invalid_reason"
    ).isNull()
    return edges.filter(is_valid_edge).selectExpr(
        "concept_id_1 AS source", "concept_id_2 AS target"
    )


def concept_closure_rebuild(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ancestor table from "Is a" edges, store it, and compare it with the release's.

    For each pair, ``shipped`` reports whether the release's table matches (``same``), has
    different levels of separation (``differs``) or lacks the pair (``missing``). All
    hierarchy-based labels depend on that table.
    """
    latest_lines = filter_latest_release(open_tables(spark, source)["vocabulary_lines"])
    closure = transitive_closure(get_valid_edges(latest_lines, IS_A))
    concepts = closure.filter(F.col("fewest") == 1).select(
        F.explode(F.array("source", "target"))
    )
    columns = VOCABULARY_SCHEMAS["concept_ancestor"].names
    rebuilt = union_all(
        [
            closure.select("target", "source", "fewest", "most").toDF(*columns),
            concepts.distinct().selectExpr("col", "col", "0", "0").toDF(*columns),
        ]
    )
    stored = TableStore(spark, out_dir).replace(REBUILT_CLOSURE, rebuilt)

    key_cols, level_cols = columns[:2], columns[2:]
    shipped = parse_typed_rows(latest_lines, "concept_ancestor")
    in_rebuilt = F.col("ours")
    in_shipped = F.col("theirs")
    combined = union_all(
        [stored.withColumn("ours", F.lit(1)), shipped.withColumn("theirs", F.lit(1))]
    )
    match_status = (
        F.when(F.bool_or(in_rebuilt & in_shipped), "same")
        .when(F.bool_or(in_shipped), "differs")
        .otherwise("missing")
    )
    return (
        combined.groupBy(columns)
        .agg(
            (F.count(in_rebuilt) > 0).alias("ours"),
            (F.count(in_shipped) > 0).alias("theirs"),
        )
        .groupBy(key_cols)
        .agg(
            *[F.max(F.when(in_rebuilt, F.col(c))).alias(c) for c in level_cols],
            match_status.alias("shipped"),
        )
        .filter(F.col(level_cols[0]).isNotNull())
    )


def concept_replacement_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each replaced concept to its final replacement and count the remappable diagnoses.

    If a concept has multiple replacements, the one with the smallest id is followed.
    """
    tables = open_tables(spark, source)
    edges = get_valid_edges(
        filter_latest_release(tables["vocabulary_lines"]), REPLACED_BY
    )
    terminal_nodes = resolve_terminal_nodes(
        edges.groupBy("source").agg(F.min("target").alias("target"))
    )
    occurrences = tables["condition_occurrence"].groupBy(
        F.col("condition_concept_id").alias("source")
    )
    return terminal_nodes.join(occurrences.count(), "source", "left").select(
        F.col("source").alias("concept_id"),
        F.col("target").alias("final_concept_id"),
        "hops",
        F.coalesce("count", F.lit(0)).alias("occurrence_count"),
    )
