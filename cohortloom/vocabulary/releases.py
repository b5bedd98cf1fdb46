"""Diff downloaded releases against the installed vocabulary, and upsert their concepts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import cohorts
from cohortloom.operators.changes import diff_snapshots
from cohortloom.operators.codesets import get_valid_descendants
from cohortloom.operators.temporal import INDEX_DATE, get_latest_per_group
from cohortloom.plans import omop
from cohortloom.scratch import materialize
from cohortloom.session import run_concurrently
from cohortloom.sources.schemas import VOCABULARY_SCHEMAS
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study
from cohortloom.vocabulary.hierarchy import get_hierarchy_for_root
from cohortloom.vocabulary.lines import (
    get_invalid_lines,
    filter_latest_release,
    parse_lines,
    get_release_dates,
    get_valid_rows,
    parse_typed_rows,
)

MERGED_CONCEPTS_TABLE = "concept_merged"
CONCEPT_ERRORS_TABLE = "concept_faults"


def _deduplicate_concepts(parsed: DataFrame) -> DataFrame:
    """Deduplicate a release's valid rows by concept id, keeping the last line of the last file."""
    order_cols = ["file_id", "line_no"]
    valid_rows = get_valid_rows(parsed, "concept", *order_cols)
    return get_latest_per_group(valid_rows, ["concept_id"], order_cols).drop(
        *order_cols
    )


def merge_release(store: TableStore, lines: DataFrame, release: date) -> None:
    """Upsert one release's concepts into the merged concept table, keyed by ``concept_id``.

    Invalid lines go to a separate table in the same transaction. Rows from later releases are
    never overwritten, so releases can arrive in any order.
    """
    parsed = parse_lines(lines.filter(F.col("release_date") == release), "concept")
    invalid_lines = get_invalid_lines(parsed)
    concepts = _deduplicate_concepts(parsed).withColumn("release_date", F.lit(release))
    latest_release = max(
        store.snapshot().notes(MERGED_CONCEPTS_TABLE).get("release", ""),
        release.isoformat(),
    )
    if latest_release > release.isoformat():
        newer_concepts = store.read(MERGED_CONCEPTS_TABLE).filter(
            F.col("release_date") > release
        )
        concepts = concepts.join(newer_concepts, "concept_id", "left_anti")
    with store.update() as txn:
        if CONCEPT_ERRORS_TABLE in txn:
            txn.drop_partitions(CONCEPT_ERRORS_TABLE, [release.isoformat()])
        run_concurrently(
            store.spark,
            [
                lambda: txn.upsert(MERGED_CONCEPTS_TABLE, concepts, ["concept_id"]),
                lambda: txn.replace_partitions(
                    CONCEPT_ERRORS_TABLE, invalid_lines, "release_date"
                ),
            ],
        )
        txn.note(MERGED_CONCEPTS_TABLE, release=latest_release)


def concept_upsert(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert every downloaded release into a stored copy of the installed concept table.

    Unlike a full refresh, this retains concepts that are absent from a download. ``release_date``
    records which release last wrote each row.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir)
    if MERGED_CONCEPTS_TABLE not in store:
        installed = tables["concept"].select(VOCABULARY_SCHEMAS["concept"].names)
        store.replace(
            MERGED_CONCEPTS_TABLE,
            installed.selectExpr("*", "date(NULL) AS release_date"),
        )
    for release in get_release_dates(tables["vocabulary_lines"]):
        merge_release(store, tables["vocabulary_lines"], release)
    return store.read(MERGED_CONCEPTS_TABLE)


def vocabulary_release_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Diff the latest release against the installed concept table, and classify each change."""
    tables = open_tables(spark, source)
    latest_concepts = _deduplicate_concepts(
        parse_lines(filter_latest_release(tables["vocabulary_lines"]), "concept")
    )
    was_valid = F.isnull("old.invalid_reason")
    is_valid = F.isnull("new.invalid_reason")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "absent")
        .when(was_valid & ~is_valid, "deprecated")
        .when(~was_valid & is_valid, "revived")
        .when(F.col("old.concept_name") != F.col("new.concept_name"), "renamed")
        .otherwise("other")
    )
    return (
        diff_snapshots(tables["concept"], latest_concepts, ["concept_id"])
        .filter(F.col("change_type") != "unchanged")
        .select(
            "concept_id",
            change_type.alias("change_type"),
            F.col("old.concept_name").alias("old_name"),
            F.col("new.concept_name").alias("new_name"),
        )
    )


def vocabulary_label_drift(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the persons whose label or index date would change under the latest release."""
    installed = open_tables(spark, source)
    latest_lines = filter_latest_release(installed["vocabulary_lines"])
    root = study.outcome.root_concept_id
    new_codes = get_valid_descendants(
        parse_typed_rows(latest_lines, "concept"),
        get_hierarchy_for_root(latest_lines, root),
        root,
    )
    old_cohort, new_cohort = (
        cohorts.assign_index_dates(omop.get_milestones(installed, codes))
        for codes in (
            omop.get_case_codes(installed, study),
            materialize(new_codes, "codes"),
        )
    )
    comparison_cols = [
        F.col(version)[name].alias(f"{version}_{name}")
        for name in ("is_target", INDEX_DATE)
        for version in ("old", "new")
    ]
    changed_persons = diff_snapshots(old_cohort, new_cohort, ["person_id"]).filter(
        F.col("change_type") != "unchanged"
    )
    return changed_persons.select("person_id", *comparison_cols)
