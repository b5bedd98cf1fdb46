import random
import statistics
from itertools import combinations

from cohortloom.operators.correlation import compute_pairwise_correlations
from cohortloom.operators.frames import create_local_dataframe
from tests.support import assert_rows, settings


def test_pairwise_correlations_match_reference_across_batch_sizes(spark):
    rng = random.Random(11)
    generators = {
        "constant": lambda: 0.1,
        "Offset": lambda: 1e6 + rng.random(),
        "filler": lambda: rng.choice([999999.0, *[rng.gauss(5, 1)] * 30]),
        "plain": lambda: rng.gauss(0, 1),
        "éclair": lambda: float(rng.randrange(2)),
    }
    subjects = [
        {n: gen() for n, gen in generators.items() if rng.random() < 0.6}
        for _ in range(300)
    ]
    subjects += [{"lonely": 1.0}, {"once": 1.0, "plain": 2.0}]
    expected = []
    for a, b in combinations(
        sorted({name for subject in subjects for name in subject}), 2
    ):
        if pairs := [(row[a], row[b]) for row in subjects if a in row and b in row]:
            x, y = zip(*pairs)
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(pairs),
                    statistics.correlation(x, y) if has_variance else None,
                )
            )

    rows = [
        (subject_id, *item)
        for subject_id, subject in enumerate(subjects)
        for item in subject.items()
    ]
    df = create_local_dataframe(
        spark, rows, "id int, feature_name string, feature_value double"
    )
    for batch_size in ("1", "7", "10000"):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert_rows(compute_pairwise_correlations(df, "id"), expected)
