"""Expressions that normalize age and gender across the OMOP and hospital sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The (female, male) gender codes of each source.
OMOP_GENDERS = ("FEMALE", "MALE")
HOSPITAL_GENDERS = ("F", "M")


def female(gender_codes: tuple[str, str]) -> Column:
    """Encode ``gender`` as 1 for female or 0 for male; null unless a code matches exactly."""
    return F.when(F.col("gender") == gender_codes[0], 1).when(
        F.col("gender") == gender_codes[1], 0
    )


def age_at_index() -> Column:
    """Compute age at the index date for OMOP, which records only the year of birth."""
    return F.year("index_date") - F.col("year_of_birth")


def decade(age: Column) -> Column:
    """Round an age down to a multiple of ten."""
    return (F.floor(age / 10) * 10).cast("int")
