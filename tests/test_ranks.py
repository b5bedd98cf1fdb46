import random
import statistics
from collections import defaultdict

import pytest

from cohortloom.functions.chance import seeded_hash
from cohortloom.operators import ranks
from cohortloom.operators.frames import create_local_dataframe
from tests.support import assert_rows, settings


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(5)
    extremes = [0.0, -0.0, 5e-324, -1e-300, 1e300, -1e300, 999999.0, 1.0, 1.0 + 2e-16]
    generators = {
        "tied": lambda: float(rng.randrange(-3, 4)),
        "spread": lambda: rng.gauss(0, 100),
        "narrow": lambda: 1e9 + rng.random(),
        None: lambda: rng.choice(extremes),
    }
    rows = [
        (group, generate_value(), rng.randrange(2))
        for extra_rows, (group, generate_value) in enumerate(generators.items())
        for _ in range(300 + extra_rows)
    ]
    return rows + [
        ("tied", None, 1),
        ("alone", 4.0, 1),
        ("two", 1.0, 0),
        ("two", 1000.0, 0),
    ]


def group_readings(readings):
    groups = defaultdict(list)
    for group, value, label in readings:
        if value is not None:
            groups[group].append((value, label))
    return groups


def test_exact_median(spark, readings, either_size):
    df = create_local_dataframe(spark, readings, "name string, value double, label int")
    groups = group_readings(readings).items()
    expected = [
        (group, statistics.median(value for value, _ in samples))
        for group, samples in groups
    ]
    assert_rows(ranks.exact_median(df, ["name"], "value"), expected, tolerance=1e-15)


def test_area_under_curve_matches_pairwise_reference(spark, readings):
    def compute_pairwise_auc(samples):
        pair_scores = [
            (a > b) + (a == b) / 2
            for a, a_label in samples
            if a_label
            for b, b_label in samples
            if not b_label
        ]
        return statistics.fmean(pair_scores) if pair_scores else None

    df = create_local_dataframe(spark, readings, "name string, value double, label int")
    expected = [
        (group, compute_pairwise_auc(samples))
        for group, samples in group_readings(readings).items()
    ]
    assert_rows(ranks.area_under_curve(df, ["name"], "value", "label"), expected)


def test_random_positions_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(900).selectExpr("id", "least(id % 10, 2) AS team")
    numbered_rows = ranks.add_random_position(
        df, ["team"], "id", seeded_hash("id", 1)
    ).collect()
    for team, size in enumerate([90, 90, 720]):
        assert sorted(
            row.position for row in numbered_rows if row.team == team
        ) == list(range(size))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            ranks.add_random_position(
                df.repartition(5), ["team"], "id", seeded_hash("id", 1)
            ),
            numbered_rows,
        )
