"""The parameters of a study. The defaults describe the atrial fibrillation study."""

from __future__ import annotations

import re
import tomllib
from dataclasses import dataclass
from pathlib import Path

LABEL_PREFIX = "target_"


@dataclass(frozen=True)
class Outcome:
    """The case definition for a study outcome.

    Attributes:
        label: name of the 0/1 label column; summaries find it by its ``target_`` prefix.
        phrase: text that the title of a billing code must contain (case-insensitive).
        root_concept_id: the concept whose descendants are the outcome's standard codes.
    """

    label: str
    phrase: str
    root_concept_id: int | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(rf"{LABEL_PREFIX}\w+", self.label):
            raise ValueError(
                f"label {self.label!r} must be {LABEL_PREFIX!r} and a plain name"
            )

    @property
    def title(self) -> str:
        """The outcome's display name in reports."""
        return self.phrase.title()


@dataclass(frozen=True)
class Lab:
    """A lab test: its item code in the hospital extract and its standard concept name."""

    itemid: int
    name: str

    @property
    def column(self) -> str:
        """The test's snake_case column name, such as ``urea_nitrogen``."""
        return re.sub(r"\W+", "_", self.name.lower()).strip("_")


@dataclass(frozen=True)
class Criteria:
    """Inclusion criteria. Bounds are inclusive, and ``None`` disables a criterion."""

    min_age: int | None = 0
    max_age: int | None = None
    gender: str | None = None


# The default outcome: label column, billing-title phrase and root concept.
ATRIAL_FIBRILLATION = Outcome("target_ecg_afib", "atrial fibrillation", 4068155)

# The default lab panel: item code and test name, in feature matrix column order.
LAB_PANEL = (
    Lab(51249, "MCHC"),
    Lab(51277, "RDW"),
    Lab(51006, "Urea Nitrogen"),
    Lab(51301, "White Blood Cells"),
)


@dataclass(frozen=True)
class Study:
    """The configurable parameters of a run.

    Attributes:
        outcome: the prediction target.
        labs: the tests that become columns of the lab feature matrix.
        lookback_days: length of the lookback window for lab results before the index date.
        criteria: inclusion criteria for the filtered hospital cohort.
        sample_size: number of patients drawn by jobs that sample.
        seed: random seed for all samples, folds, controls and partners.
    """

    outcome: Outcome = ATRIAL_FIBRILLATION
    labs: tuple[Lab, ...] = LAB_PANEL
    lookback_days: int = 180
    criteria: Criteria = Criteria()
    sample_size: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.labs or len({lab.column for lab in self.labs}) < len(self.labs):
            raise ValueError(
                "a study needs at least one lab, and its labs need distinct names"
            )
        if self.lookback_days < 0 or self.sample_size < 0:
            raise ValueError("lookback_days and sample_size cannot be negative")

    @property
    def label(self) -> str:
        """Name of the label column."""
        return self.outcome.label

    @property
    def lab_columns(self) -> dict[str, str]:
        """Mapping from lab name to feature matrix column name."""
        return {lab.name: lab.column for lab in self.labs}


DEFAULT_STUDY = Study()


def read_study(path: str | Path) -> Study:
    """Read a study from a TOML file. Keys match the ``Study`` attributes and are all optional."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if "outcome" in config:
        config["outcome"] = Outcome(**config["outcome"])
    if "criteria" in config:
        config["criteria"] = Criteria(**config["criteria"])
    if "labs" in config:
        config["labs"] = tuple(Lab(**lab) for lab in config["labs"])
    return Study(**config)
