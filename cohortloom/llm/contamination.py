"""Detect and remove training documents that are contaminated with benchmark text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.phrase_index import PhraseIndex, SearchConfig
from cohortloom.operators.joins import join_lookup
from cohortloom.scratch import materialize

_ROW_KEY = ["segment", "start"]


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    min_percent: float = 5,
) -> DataFrame:
    """Measure benchmark overlap for each indexed row.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``. ``n_hit`` counts
    the words covered by any benchmark phrase match. A document is contaminated if that count is
    nonzero and at least ``min_percent`` of its words. ``item_ids`` lists the distinct matched items
    in ascending order; items with a null ID count towards ``n_hit`` but are not listed.
    """
    preceding_window = (
        Window.partitionBy(_ROW_KEY)
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = F.greatest("first_word", F.max("end_word").over(preceding_window))
    hits = (
        index.search(benchmark, search)
        .withColumn(
            "new_words", F.greatest(F.col("end_word") - uncovered_start, F.lit(0))
        )
        .groupBy(_ROW_KEY)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        index.documents()
        .join(hits, _ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    min_percent: float = 5,
) -> DataFrame:
    """Drop rows whose ``doc_id`` matches a contaminated document. Rows with a null ID are kept."""
    report = detect_contamination(
        PhraseIndex.build(docs), benchmark, search, min_percent
    )
    contaminated_ids = materialize(
        report.filter("contaminated").select("doc_id"), "contaminated"
    )
    return join_lookup(docs, contaminated_ids, ["doc_id"], "left_anti")
