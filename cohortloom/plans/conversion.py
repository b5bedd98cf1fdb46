"""Convert a hospital extract to four OMOP clinical tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.operators.codesets import BILLING_CODE_KEY, filter_valid_concepts
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.sizing import fits_broadcast, is_large, materialize_if_costly
from cohortloom.scratch import materialize
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Study
from cohortloom.vocabulary.agreement import build_billing_code_map
from cohortloom.vocabulary.lines import filter_latest_release

QUARANTINE_TABLE = "unconverted_rows"
UNMAPPED_CONCEPT_ID = 0

# Maps hospital gender codes to OMOP concept names.
_GENDERS = {"F": "FEMALE", "M": "MALE"}

_HAS_AGE = "coalesce(anchor_age >= 0, false)"

# Maps each OMOP table to its source table in the extract.
_SOURCE_TABLES = {
    "person": "patients",
    "visit_occurrence": "admissions",
    "condition_occurrence": "diagnoses_icd",
    "measurement": "labevents",
}

# The quarantine reason and the source row as JSON. Both are null for valid rows.
_ERROR_COLUMNS = ("reason", "row")

# The event date, source value and concept ID columns of each OMOP table.
_REPORT_COLUMNS = {
    "person": ("date(NULL)", "gender_source_value", "gender_concept_id"),
    "visit_occurrence": ("visit_start_date", "visit_source_value", "visit_concept_id"),
    "condition_occurrence": (
        "condition_start_date",
        "condition_source_value",
        "condition_concept_id",
    ),
    "measurement": (
        "measurement_date",
        "measurement_source_value",
        "measurement_concept_id",
    ),
}


def extract_to_omop(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Convert the hospital extract to stored OMOP tables and return a report of their rows.

    The store can then be used as input to the OMOP study. Billing codes are mapped using the latest
    vocabulary release, and genders and the study's labs by name; everything else gets concept 0.
    Rows that cannot be converted are quarantined in ``unconverted_rows``, with the reason.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir)
    omop_tables = _convert_tables(tables.replacing(**_validate_rows(tables)), study)
    with store.update() as update:
        rejected_by_table = update.replace_sound(omop_tables, _ERROR_COLUMNS)
        update.replace_all(
            {QUARANTINE_TABLE: _build_quarantine_table(rejected_by_table)}
        )
    report_df = union_all(
        store.read(name).selectExpr(
            "*",
            f"'{name}' AS table_name",
            f"{date_expr} AS event_date",
            f"{value_col} AS source_value",
            f"{concept_col} AS concept_id",
        )
        for name, (date_expr, value_col, concept_col) in _REPORT_COLUMNS.items()
    )
    return report_df.select(
        *(
            "table_name",
            "person_id",
            "visit_occurrence_id",
            "event_date",
            "year_of_birth",
        ),
        *("value_as_number", "source_value", "concept_id"),
    )


def _validate_rows(tables: Tables) -> dict[str, DataFrame]:
    """Add ``_ERROR_COLUMNS`` to each source table, deduplicating diagnoses and lab results."""
    ages, has_age = _build_age_lookup(tables)

    def validate_events(
        rows: DataFrame, time_col: str, null_time_reason: str
    ) -> DataFrame:
        reason = (
            F.when(has_age.isNull(), "unknown patient")
            .when(~has_age, "patient without a usable age")
            .when(F.isnull(time_col), null_time_reason)
        )
        return join_lookup(rows, ages, ["subject_id"], "left").withColumn(
            "reason", reason
        )

    admit_times = tables["admissions"].select("hadm_id", "admittime")
    diagnoses = join_lookup(
        tables["diagnoses_icd"], admit_times, ["hadm_id"], "left"
    ).distinct()
    # Materialize if large, so that no task holds this join and the next two lookups in memory at once.
    diagnoses = materialize_if_costly(diagnoses, "extract")
    lab_results = tables["labevents"].distinct()
    if is_large(lab_results) and not fits_broadcast(ages):
        # A salted join scans its input twice, the first time to find the hot keys.
        lab_results = materialize_if_costly(lab_results, "extract")
    age_error = F.when(~F.expr(_HAS_AGE), "no usable age")
    validated_tables = {
        "patients": tables["patients"].withColumn("reason", age_error),
        "admissions": validate_events(
            tables["admissions"], "admittime", "no admission time"
        ),
        "diagnoses_icd": validate_events(diagnoses, "admittime", "unknown admission"),
        "labevents": validate_events(lab_results, "charttime", "no chart time"),
    }
    is_invalid = F.isnotnull("reason")
    return {
        name: df.withColumn(
            "row", F.when(is_invalid, F.to_json(F.struct(tables[name].columns)))
        )
        for name, df in validated_tables.items()
    }


def _build_age_lookup(tables: Tables) -> tuple[DataFrame, Column]:
    """Return a lookup keyed by ``subject_id`` and a valid-age predicate to apply after the join.

    The predicate is null for unknown patients. If there are too many patients to broadcast, the
    lookup holds only exceptions: IDs that match no patient, several, or one without a valid age.
    """
    ages = tables["patients"].selectExpr("subject_id", f"{_HAS_AGE} AS has_age")
    referenced_ids = union_all(
        tables[name].select("subject_id")
        for name in ("admissions", "diagnoses_icd", "labevents")
    )
    if not is_large(referenced_ids) or fits_broadcast(ages):
        return ages, F.col("has_age")
    exceptions_df = (
        referenced_ids.distinct()
        .join(ages, "subject_id", "left")
        .withColumn("entries", F.count("*").over(Window.partitionBy("subject_id")))
        .filter("has_age IS NOT TRUE OR entries > 1")
    )
    has_no_exception = F.isnotnull("subject_id") & F.isnull("entries")
    return materialize_if_costly(exceptions_df, "patients"), has_no_exception | F.col(
        "has_age"
    )


def _build_quarantine_table(rejected_by_table: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{_SOURCE_TABLES[name]}' AS table_name",
            "person_id AS subject_id",
            *_ERROR_COLUMNS,
        )
        for name, df in rejected_by_table.items()
    )


def _convert_tables(tables: Tables, study: Study) -> dict[str, DataFrame]:
    lab_names = {lab.itemid: lab.name for lab in study.labs}
    concepts = filter_valid_concepts(tables["concept"]).filter(
        F.col("concept_name").isin(*_GENDERS.values(), *lab_names.values())
    )
    concept_ids = dict(
        concepts.groupBy("concept_name").agg(F.min("concept_id")).collect()
    )

    def map_to_concept_id(column: str, concept_names: Mapping) -> Column:
        when_exprs = [
            F.when(F.col(column) == value, concept_ids.get(name))
            for value, name in concept_names.items()
        ]
        return F.coalesce(*when_exprs, F.lit(UNMAPPED_CONCEPT_ID)).cast("bigint")

    code_map = build_billing_code_map(
        filter_latest_release(tables["vocabulary_lines"])
    ).distinct()
    # Match only valid diagnoses, so that a quarantined row does not fan out to multiple concepts.
    code_map = materialize(code_map, "codes").withColumn("is_fit", F.lit(True))
    diagnoses = tables["diagnoses_icd"].withColumn("is_fit", F.isnull("reason"))
    diagnoses = join_lookup(diagnoses, code_map, [*BILLING_CODE_KEY, "is_fit"], "left")
    person_id = F.col("subject_id")
    visit_id = F.col("hadm_id")
    admit_date = F.col("admittime").cast("date")
    return {
        "person": _select_with_error_columns(
            tables["patients"],
            person_id=person_id,
            gender_concept_id=map_to_concept_id("gender", _GENDERS),
            year_of_birth=F.col("anchor_year") - F.col("anchor_age"),
            gender_source_value=F.col("gender"),
        ),
        "visit_occurrence": _select_with_error_columns(
            tables["admissions"],
            visit_occurrence_id=visit_id,
            person_id=person_id,
            visit_concept_id=F.lit(UNMAPPED_CONCEPT_ID).cast("bigint"),
            visit_start_date=admit_date,
            visit_end_date=F.greatest("admittime", "dischtime").cast("date"),
            visit_source_value=F.col("admission_type"),
        ),
        "condition_occurrence": _select_with_error_columns(
            diagnoses,
            condition_occurrence_id=F.monotonically_increasing_id(),
            person_id=person_id,
            condition_concept_id=F.coalesce("concept_id", F.lit(UNMAPPED_CONCEPT_ID)),
            condition_start_date=admit_date,
            condition_end_date=F.lit(None).cast("date"),
            visit_occurrence_id=visit_id,
            condition_source_value=F.col("icd_code"),
        ),
        "measurement": _select_with_error_columns(
            tables["labevents"],
            measurement_id=F.col("labevent_id"),
            person_id=person_id,
            measurement_concept_id=map_to_concept_id("itemid", lab_names),
            measurement_date=F.col("charttime").cast("date"),
            measurement_datetime=F.col("charttime"),
            value_as_number=F.col("valuenum"),
            unit_concept_id=F.lit(None).cast("bigint"),
            visit_occurrence_id=visit_id,
            measurement_source_value=F.col("itemid").cast("string"),
            unit_source_value=F.col("valueuom"),
        ),
    }


def _select_with_error_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    return rows.select(
        *[value.alias(name) for name, value in columns.items()], *_ERROR_COLUMNS
    )
