"""Code sets and name lookups built from the OMOP vocabulary and the ICD billing dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.text import contains_phrase
from cohortloom.operators.joins import prune_lookup, join_lookup
from cohortloom.study import Outcome

BILLING_CODE_KEY = ["icd_code", "icd_version"]


def filter_valid_concepts(concept: DataFrame) -> DataFrame:
    """Return concepts that are not deprecated, ignoring validity dates."""
    return concept.filter(F.col("invalid_reason").isNull())


def deduplicate_concepts(concept: DataFrame) -> DataFrame:
    """Keep one row per concept, preferring valid rows, then the lowest name, then standard rows."""
    sort_key = F.struct(
        F.isnotnull("invalid_reason"),
        "concept_name",
        ~F.col("standard_concept").eqNullSafe("S"),
    )
    preferred_row = F.min_by(F.struct(concept.columns), sort_key).alias("chosen")
    return concept.groupBy("concept_id").agg(preferred_row).select("chosen.*")


def get_descendants(concept_ancestor: DataFrame, root_id: int | None) -> DataFrame:
    """Return the ``concept_id`` of every descendant of ``root_id``, without deduplicating.

    The root itself is included only if the hierarchy has a self-referencing row for it.
    """
    if root_id is None:
        raise ValueError(
            "the outcome needs a root concept to be found through the hierarchy"
        )
    descendants = concept_ancestor.filter(F.col("ancestor_concept_id") == root_id)
    return descendants.select(F.col("descendant_concept_id").alias("concept_id"))


def get_valid_descendants(
    concept: DataFrame, concept_ancestor: DataFrame, root_id: int | None
) -> DataFrame:
    """Return the ``concept_id`` of each valid descendant of ``root_id``, used to identify cases."""
    valid_ids = filter_valid_concepts(concept).select("concept_id")
    return valid_ids.join(
        get_descendants(concept_ancestor, root_id), "concept_id", "left_semi"
    )


def get_valid_concept_ancestors(
    concept: DataFrame, concept_ancestor: DataFrame, id_col: str
) -> DataFrame:
    """Return distinct pairs of a valid concept id, as ``id_col``, and ``ancestor_concept_id``."""
    edges = concept_ancestor.select(
        "ancestor_concept_id", F.col("descendant_concept_id").alias(id_col)
    )
    valid_ids = filter_valid_concepts(concept).select(F.col("concept_id").alias(id_col))
    return edges.join(valid_ids, id_col, "left_semi").distinct()


def get_concept_names(
    concept: DataFrame, events: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Return an ``id_col`` to ``name_col`` lookup covering at least the concepts in ``events``."""
    lookup = concept.select(
        F.col("concept_id").alias(id_col), F.col("concept_name").alias(name_col)
    )
    return prune_lookup(lookup, events, id_col)


def with_concept_name(
    df: DataFrame, concept: DataFrame, id_col: str, name_col: str, how: str = "inner"
) -> DataFrame:
    """Look up the concept name for ``id_col`` and add it as ``name_col``."""
    return join_lookup(
        df, get_concept_names(concept, df, id_col, name_col), [id_col], how
    )


def get_standard_ids_by_name(concept: DataFrame) -> DataFrame:
    """Return the smallest standard concept id per lowercase name, ignoring domain and validity."""
    return (
        concept.filter(F.col("standard_concept") == "S")
        .groupBy(F.lower("concept_name").alias("match_name"))
        .agg(F.min("concept_id").alias("matched_concept_id"))
    )


def find_billing_codes(
    icd_dictionary: DataFrame, outcomes: Sequence[Outcome]
) -> DataFrame:
    """Return ICD codes and versions whose title mentions an outcome, with a flag per label."""
    flags = {
        outcome.label: contains_phrase("long_title", outcome.phrase)
        for outcome in outcomes
    }
    return icd_dictionary.filter(reduce(or_, flags.values())).select(
        *BILLING_CODE_KEY, *[flag.alias(label) for label, flag in flags.items()]
    )
