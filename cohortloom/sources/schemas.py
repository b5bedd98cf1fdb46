"""Declared schemas for all input tables. Non-nullable fields are required."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}


def _build_schema(**columns: str) -> StructType:
    """Build a schema from type names; a trailing ``!`` marks a required column."""
    return StructType(
        [
            StructField(
                name,
                _TYPES[type_name.rstrip("!")],
                nullable=not type_name.endswith("!"),
            )
            for name, type_name in columns.items()
        ]
    )


# The nine vocabulary tables of the OMOP Common Data Model (CDM), version 5.4.
VOCABULARY_SCHEMAS = {
    "vocabulary": _build_schema(
        vocabulary_id="string!",
        vocabulary_name="string!",
        vocabulary_reference="string",
        vocabulary_version="string",
        vocabulary_concept_id="bigint!",
    ),
    "domain": _build_schema(
        domain_id="string!",
        domain_name="string!",
        domain_concept_id="bigint!",
    ),
    "concept_class": _build_schema(
        concept_class_id="string!",
        concept_class_name="string!",
        concept_class_concept_id="bigint!",
    ),
    "relationship": _build_schema(
        relationship_id="string!",
        relationship_name="string!",
        is_hierarchical="string!",
        defines_ancestry="string!",
        reverse_relationship_id="string!",
        relationship_concept_id="bigint!",
    ),
    "concept": _build_schema(
        concept_id="bigint!",
        concept_name="string!",
        domain_id="string!",
        vocabulary_id="string!",
        concept_class_id="string!",
        standard_concept="string",
        concept_code="string!",
        valid_start_date="date!",
        valid_end_date="date!",
        invalid_reason="string",
    ),
    "concept_relationship": _build_schema(
        concept_id_1="bigint!",
        concept_id_2="bigint!",
        relationship_id="string!",
        valid_start_date="date!",
        valid_end_date="date!",
        invalid_reason="string",
    ),
    "concept_ancestor": _build_schema(
        ancestor_concept_id="bigint!",
        descendant_concept_id="bigint!",
        min_levels_of_separation="int!",
        max_levels_of_separation="int!",
    ),
    "concept_synonym": _build_schema(
        concept_id="bigint",
        concept_synonym_name="string",
        language_concept_id="bigint",
    ),
    "drug_strength": _build_schema(
        drug_concept_id="bigint!",
        ingredient_concept_id="bigint!",
        amount_value="double",
        amount_unit_concept_id="bigint",
        numerator_value="double",
        numerator_unit_concept_id="bigint",
        denominator_value="double",
        denominator_unit_concept_id="bigint",
        box_size="int",
        valid_start_date="date!",
        valid_end_date="date!",
        invalid_reason="string",
    ),
}

# The clinical tables of the OMOP CDM.
OMOP_SCHEMAS = {
    "person": _build_schema(
        person_id="bigint!",
        gender_concept_id="bigint!",
        year_of_birth="int!",
        gender_source_value="string",
    ),
    "visit_occurrence": _build_schema(
        visit_occurrence_id="bigint!",
        person_id="bigint!",
        visit_concept_id="bigint!",
        visit_start_date="date!",
        visit_end_date="date!",
    ),
    "condition_occurrence": _build_schema(
        condition_occurrence_id="bigint!",
        person_id="bigint!",
        condition_concept_id="bigint!",
        condition_start_date="date!",
        condition_end_date="date",
        visit_occurrence_id="bigint",
    ),
    "measurement": _build_schema(
        measurement_id="bigint!",
        person_id="bigint!",
        measurement_concept_id="bigint!",
        measurement_date="date!",
        measurement_datetime="timestamp",
        value_as_number="double",
        unit_concept_id="bigint",
        visit_occurrence_id="bigint",
    ),
}

# The tables of a raw hospital extract.
HOSPITAL_SCHEMAS = {
    "patients": _build_schema(
        subject_id="bigint!",
        gender="string",
        anchor_age="int",
        anchor_year="int!",
    ),
    "admissions": _build_schema(
        hadm_id="bigint!",
        subject_id="bigint!",
        admittime="timestamp!",
        dischtime="timestamp",
        admission_type="string",
    ),
    "d_icd_diagnoses": _build_schema(
        icd_code="string!",
        icd_version="int!",
        long_title="string",
    ),
    "diagnoses_icd": _build_schema(
        subject_id="bigint!",
        hadm_id="bigint!",
        seq_num="int!",
        icd_code="string",
        icd_version="int",
    ),
    "labevents": _build_schema(
        labevent_id="bigint!",
        subject_id="bigint!",
        hadm_id="bigint",
        specimen_id="bigint!",
        itemid="int!",
        charttime="timestamp",
        storetime="timestamp",
        value_text="string",
        valuenum="double",
        valueuom="string",
        abnormal_flag="string",
        comment_text="string",
    ),
}

# Downloaded vocabulary files, one row per line of text; line 1 of a file is its header.
VOCABULARY_LINES = _build_schema(
    file_id="bigint!",
    line_no="bigint!",
    release_date="date!",
    file_name="string!",
    line_text="string!",
)

SCHEMAS = {
    **VOCABULARY_SCHEMAS,
    **OMOP_SCHEMAS,
    **HOSPITAL_SCHEMAS,
    "vocabulary_lines": VOCABULARY_LINES,
}
