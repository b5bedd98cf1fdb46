"""Compare outcome definitions based on the concept hierarchy, concept names and billing codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.text import contains_phrase
from cohortloom.operators import cohorts
from cohortloom.operators.codesets import (
    BILLING_CODE_KEY,
    find_billing_codes,
    get_descendants,
)
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import join_lookup, semi_join
from cohortloom.plans import hospital, omop
from cohortloom.scratch import materialize
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study
from cohortloom.vocabulary.hierarchy import (
    MAPS_TO,
    get_hierarchy_for_root,
    get_valid_edges,
)
from cohortloom.vocabulary.lines import filter_latest_release, parse_typed_rows

# Billing codes are concepts whose vocabulary_id is ICD followed by a version, such as ICD10.
_BILLING_SYSTEM_PATTERN = r"\AICD(0|-?[1-9][0-9]*)\z"


def code_set_agreement(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the latest release's outcome codes by hierarchy, name or synonym, with person counts."""
    tables = open_tables(spark, source)
    outcome = study.outcome
    latest_lines = filter_latest_release(tables["vocabulary_lines"])
    root = outcome.root_concept_id

    def find_phrase_matches(table: str, text_col: str) -> DataFrame:
        candidates = parse_typed_rows(
            latest_lines, table, contains_phrase("line_text", outcome.phrase)
        )
        return candidates.filter(contains_phrase(text_col, outcome.phrase))

    matches_by_method = {
        "by_hierarchy": get_descendants(
            get_hierarchy_for_root(latest_lines, root), root
        ),
        "by_name": find_phrase_matches("concept", "concept_name"),
        "by_synonym": find_phrase_matches("concept_synonym", "concept_synonym_name"),
    }
    matches = union_all(
        df.select("concept_id", F.lit(method).alias("way"))
        for method, df in matches_by_method.items()
    )
    flags = [
        F.bool_or(F.col("way") == method).alias(method) for method in matches_by_method
    ]
    codes = materialize(matches.dropna().groupBy("concept_id").agg(*flags), "codes")
    diagnoses = tables["condition_occurrence"].selectExpr(
        "condition_concept_id AS concept_id", "person_id"
    )
    person_counts = (
        semi_join(diagnoses, codes.select("concept_id"))
        .groupBy("concept_id")
        .agg(F.count_distinct("person_id").alias("person_count"))
    )
    return codes.join(person_counts, "concept_id", "left").fillna({"person_count": 0})


def build_billing_code_map(lines: DataFrame) -> DataFrame:
    """Map each ICD code (in the dotless hospital format) and version to its target concept ids."""
    icd_concepts = parse_typed_rows(
        lines, "concept", F.col("line_text").contains("ICD")
    ).select(
        F.col("concept_id").alias("source"),
        F.replace("concept_code", F.lit(".")).alias("icd_code"),
        F.regexp_extract("vocabulary_id", _BILLING_SYSTEM_PATTERN, 1).alias(
            "icd_version"
        ),
    )
    icd_concepts = icd_concepts.filter(F.col("icd_version") != "").distinct()
    return icd_concepts.join(
        get_valid_edges(lines, MAPS_TO).distinct(), "source"
    ).select(
        "icd_code",
        F.col("icd_version").try_cast("int"),
        F.col("target").alias("concept_id"),
    )


def icd_hierarchy_labels(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Label each admitted patient by code title and by hierarchy, and count unmapped diagnoses.

    Billing codes are mapped to standard concepts using the latest release. The installed
    hierarchy determines which of those concepts are outcome codes, as in the OMOP study.
    """
    tables = open_tables(spark, source)
    diagnoses = tables["diagnoses_icd"]
    outcome_codes = omop.get_case_codes(tables, study).withColumn(
        "is_outcome", F.lit(True)
    )
    mapped_codes = materialize(
        build_billing_code_map(filter_latest_release(tables["vocabulary_lines"]))
        .join(outcome_codes, "concept_id", "left")
        .groupBy(BILLING_CODE_KEY)
        .agg(F.bool_or("is_outcome").alias("hierarchy_label")),
        "code-map",
    )
    title_matches = find_billing_codes(tables["d_icd_diagnoses"], [study.outcome])
    codes = union_all([title_matches, mapped_codes.filter("hierarchy_label")])
    labels = cohorts.with_labels(
        hospital.build_admission_index(tables),
        cohorts.get_billed_outcomes(diagnoses, codes),
        tables["admissions"],
    )
    billed_codes = diagnoses.select("subject_id", *BILLING_CODE_KEY)
    unmapped_counts = (
        join_lookup(billed_codes, mapped_codes, BILLING_CODE_KEY, "left_anti")
        .groupBy("subject_id")
        .count()
    )
    return labels.join(unmapped_counts, "subject_id", "left").select(
        "subject_id",
        F.col(study.label).alias("text_label"),
        "hierarchy_label",
        F.coalesce("count", F.lit(0)).alias("unmapped_count"),
    )
