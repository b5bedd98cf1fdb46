"""Random synthetic test tables with far more ties, duplicates and missing values than real data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from cohortloom.sources.schemas import VOCABULARY_SCHEMAS
from cohortloom.study import LAB_PANEL
from tests.examples import (
    ROOT_CONCEPT_ID,
    make_concept_line,
    make_file_lines,
    make_relationship_line,
)

PATIENT_IDS = range(40)
CONCEPT_IDS = [ROOT_CONCEPT_ID, *range(24)]
NAMES = [
    *[lab.name for lab in LAB_PANEL],
    "rdw",
    "RDW ",
    "a.b",
    "`q`",
    "É",
    "Atrial Fibrillation",
]
DIAGNOSIS_TITLES = [
    "ATRIAL FIBRILLATION and heart failure",
    "No atrial fibrillation",
    "Kidney disease",
    None,
]
ICD_CODES = ["001", "01", "1", "I48"]
LAB_ITEM_IDS = [5, *[lab.itemid for lab in LAB_PANEL]]
VALUES = [None, -1.5, 0.0, 0.1, 0.1, 7.25, 14.0, 999999.0]


class DirtyTableGenerator:
    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        return (
            self.standard_model()
            | self.hospital()
            | {"vocabulary_lines": self.downloads()}
        )

    def pick(self, *choices):
        return self.rng.choice(choices)

    def repeated(self, rows: list) -> list:
        return rows + self.rng.choices(rows, k=len(rows) // 4)

    def patient(self) -> int:
        """Return a skewed patient id: one id gets a third of all rows, and some ids are unknown."""
        return self.pick(1, *self.rng.sample([-1, 99, *PATIENT_IDS], 2))

    def day(self) -> date:
        return date(2019, 1, 1) + timedelta(
            90 * self.rng.randrange(9) + self.rng.randrange(4)
        )

    def time(self) -> datetime:
        return datetime(*self.day().timetuple()[:3], microsecond=self.pick(0, 0, 1))

    def standard_model(self) -> dict[str, list[tuple]]:
        pick = self.pick
        patient = self.patient
        day = self.day
        concepts = [
            (c, pick(*NAMES), pick("S", None), pick(None, None, "U"))
            for c in CONCEPT_IDS[3:-2]
        ]
        concepts += [(c, "Outcome", "S") for c in CONCEPT_IDS[:3]]
        edges = [
            (ROOT_CONCEPT_ID, 0),
            (ROOT_CONCEPT_ID, 5),
            *[(pick(*CONCEPT_IDS), pick(*CONCEPT_IDS)) for _ in range(40)],
        ]
        return {
            "concept": [
                *concepts,
                (100, "FEMALE", "S"),
                (101, "MALE", None),
                (99, "male", "S", "D"),
            ],
            "concept_ancestor": self.repeated(edges),
            "person": [
                (n, pick(*range(1930, 2030)), pick(100, 101, 101, 99, 7))
                for n in PATIENT_IDS
            ],
            "visit_occurrence": [(patient(), day()) for _ in range(150)],
            "condition_occurrence": [
                (patient(), pick(*CONCEPT_IDS), day()) for _ in range(300)
            ],
            "measurement": [
                (patient(), pick(*CONCEPT_IDS), day(), pick(*VALUES), pick(None, 3, 77))
                for _ in range(2000)
            ],
        }

    def hospital(self) -> dict[str, list[tuple]]:
        pick = self.pick
        patient = self.patient
        time = self.time
        diagnoses = [
            (
                patient(),
                pick(*range(130)),
                pick(*ICD_CODES, "I48 ", None),
                pick(9, 10, None),
            )
            for _ in range(150)
        ]
        lab_events = [
            (
                n,
                patient(),
                pick(*LAB_ITEM_IDS),
                pick(None, *[time()] * 9),
                pick(*VALUES),
                pick(None, ""),
            )
            for n in range(1200)
        ]
        return {
            "patients": [
                (
                    n,
                    pick("F", "F", "M", "M", "f", None),
                    pick(None, -1, 0, 18, 55, 89, 90),
                )
                for n in PATIENT_IDS
            ],
            "admissions": [(patient(), n, time()) for n in range(120)],
            "d_icd_diagnoses": [
                (code, v, pick(*DIAGNOSIS_TITLES))
                for code in ICD_CODES
                for v in (9, 10)
            ],
            "diagnoses_icd": self.repeated(diagnoses),
            "labevents": self.repeated(lab_events),
        }

    def downloads(self) -> list[tuple]:
        pick, lines = self.pick, []
        line_factories = {
            "concept": lambda c: make_concept_line(
                c,
                pick(*NAMES),
                pick("", "", "D"),
                pick("ICD9", "ICD10", "x"),
                pick("0.01", "1"),
            ),
            "concept_ancestor": lambda c: f"{pick(*CONCEPT_IDS)}\t{c}\t{pick(0, 1)}\t{pick(0, 1, 2)}",
            "concept_relationship": lambda c: make_relationship_line(
                c, pick(*CONCEPT_IDS), pick("Is a", "Maps to", "Concept replaced by")
            ),
            "concept_synonym": lambda c: f"{pick(c, c, 'x')}\t{pick(*NAMES)}\t1",
        }
        for release in (date(2023, 1, 1), date(2024, 1, 1), date(2024, 1, 1)):
            for table, make_line in line_factories.items():
                rows = self.repeated(
                    [make_line(pick(*CONCEPT_IDS)).split("\t") for _ in range(40)]
                )
                lines += self.damaged_file(release, table, rows)
        return lines

    def damaged_file(
        self, release: date, table: str, rows: list[list[str]]
    ) -> list[tuple]:
        columns = VOCABULARY_SCHEMAS[table].names
        column_order = self.rng.sample(range(len(columns)), len(columns))
        header, *lines = [
            "\t".join(row[i] for i in column_order) for row in [columns, *rows]
        ]
        lines = [
            self.pick(*[line] * 12, "", line + "\t", line[:-3], " " + line)
            for line in lines
        ]
        return make_file_lines(release, table, header, *lines)
