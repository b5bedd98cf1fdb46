import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from cohortloom.operators.frames import create_local_dataframe
from cohortloom.operators.risk_sets import sample_controls
from cohortloom.plans.designs import risk_set_controls, risk_set_lab_matrix
from cohortloom.study import LAB_PANEL
from tests.support import assert_rows, data_dir, run_sql

ALL_RISK_SETS_SQL = """
    WITH observed AS (
        SELECT person_id AS other, min(visit_start_date) AS since, max(visit_start_date) AS till
        FROM person JOIN visit_occurrence USING (person_id) GROUP BY ALL
    ),
    candidates AS (
        SELECT observed.*, index_date AS onset
        FROM observed LEFT JOIN $case_index ON person_id = other
    )
    SELECT person_id, coalesce(list(other ORDER BY other) FILTER (other IS NOT NULL), [])
    FROM person JOIN $case_index USING (person_id)
    LEFT JOIN candidates
        ON index_date BETWEEN since AND till AND (onset IS NULL OR onset > index_date)
    GROUP BY ALL
"""
MEASUREMENTS_SQL = """
    SELECT person_id, concept_name, measurement_date, value_as_number
    FROM measurement JOIN concept ON concept_id = measurement_concept_id
    WHERE invalid_reason IS NULL AND value_as_number IS NOT NULL
"""


def run_draw_controls(spark, cases, risk_intervals):
    return sample_controls(
        create_local_dataframe(spark, cases, "case_id bigint, index_date date"),
        create_local_dataframe(
            spark, risk_intervals, "control_id bigint, first_day date, last_day date"
        ),
        seed=1,
    ).collect()


def test_risk_sets_are_exact_before_and_after_unix_epoch(spark, either_size):
    rng = random.Random(2)
    dates = [date(1969, 11, 20) + timedelta(n) for n in range(90)]
    risk_intervals = [
        (n, rng.choice(dates[3:-3]), rng.choice(dates[3:-3])) for n in range(150)
    ]
    sampled_rows = run_draw_controls(
        spark, list(enumerate(dates)), [*risk_intervals, (999, None, None)]
    )
    assert sorted(row.index_date for row in sampled_rows) == dates
    for row in sampled_rows:
        members = [
            n
            for n, first_day, last_day in risk_intervals
            if first_day <= row.index_date <= last_day
        ]
        assert row.risk_set_size == len(members)
        assert row.control_id in (members or [None])


def test_sampling_is_uniform_regardless_of_interval_length(spark):
    day = date(2020, 6, 15)
    risk_intervals = [
        (n, day - timedelta(3**n - 1), day + timedelta(n)) for n in range(8)
    ]
    counts = Counter(
        row.control_id
        for row in run_draw_controls(
            spark, [(n, day) for n in range(8000)], risk_intervals
        )
    )
    assert [counts[n] for n in range(8)] == pytest.approx([1000] * 8, abs=120)


def test_controls_are_sampled_uniformly_from_reference_risk_sets(spark):
    folder = data_dir("sf0.01")
    risk_sets = dict(run_sql(folder, ALL_RISK_SETS_SQL).fetchall())
    sampled_rows = risk_set_controls(spark, folder).collect()
    assert sorted((r.case_id, r.risk_set_size) for r in sampled_rows) == sorted(
        (case_id, len(members)) for case_id, members in risk_sets.items()
    )
    normalized_ranks = [
        (risk_sets[row.case_id].index(row.control_id) + 0.5) / row.risk_set_size
        for row in sampled_rows
        if row.risk_set_size
    ]
    assert sum(normalized_ranks) / len(normalized_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(normalized_ranks))
    )


def test_case_and_control_lookbacks_use_case_index_date(spark):
    folder = data_dir("sf0.01")
    readings = defaultdict(list)
    for person_id, name, *reading in run_sql(folder, MEASUREMENTS_SQL).fetchall():
        readings[person_id, name].append(reading)

    def get_latest_value(person_id, lab, index_date):
        recent_readings = [
            r
            for r in readings[person_id, lab.name]
            if 0 <= (index_date - r[0]).days <= 180
        ]
        return max(recent_readings)[1] if recent_readings else None

    expected = [
        (
            case_id,
            person_id,
            index_date,
            label,
            *[get_latest_value(person_id, lab, index_date) for lab in LAB_PANEL],
        )
        for case_id, index_date, risk_set_size, control_id in risk_set_controls(
            spark, folder
        ).collect()
        for person_id, label in ((case_id, 1), (control_id, 0))
        if risk_set_size
    ]
    assert_rows(risk_set_lab_matrix(spark, folder), expected)
