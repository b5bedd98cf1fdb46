from hypothesis import given
from hypothesis import strategies as st

from cohortloom.operators import reshape
from cohortloom.operators.frames import create_local_dataframe
from cohortloom.scratch import materialize
from tests.support import assert_rows, get_query_plan

EDGE_CASE_NAMES = [
    "Hb",
    "HB",
    "hb",
    "Hb ",
    "a.b",
    "a%2Eb",
    "`q`",
    'a "b"',
    "back\\",
    "Hb#2",
    "µ",
]
LONG_FORMAT_SCHEMA = "id bigint, feature_name string, feature_value double"


@given(st.sets(st.text('aA.`"\\%#2 \tµΜ', min_size=1, max_size=4)))
def test_encoded_names_are_case_insensitively_unique_and_reversible(names):
    columns = reshape.encode_feature_names(names)
    assert len({column.upper().lower() for column in columns.values()}) == len(names)
    assert all(reshape.feature_of(column) == name for name, column in columns.items())


def test_edge_case_names_round_trip_through_materialized_matrix(spark):
    feature_rows = [(1, name, float(i)) for i, name in enumerate(EDGE_CASE_NAMES)] + [
        (2, "hb", -3.0)
    ]
    long_df = create_local_dataframe(
        spark,
        [*feature_rows, (2, "hb", -4.0), (77, "stranger", 1.0)],
        LONG_FORMAT_SCHEMA,
    )
    wide_df = materialize(reshape.pivot_features(spark.range(3), long_df, "id"), "test")
    assert wide_df.select(*wide_df.columns).count() == 3
    assert "stranger" in wide_df.columns
    assert_rows(
        reshape.unpivot_features(wide_df, ["id"]), [(0, None, None), *feature_rows]
    )


def test_wide_rows_are_never_shuffled(spark):
    long_df = create_local_dataframe(spark, [(1, "a", 1.0)], LONG_FORMAT_SCHEMA)
    subjects_df = spark.range(3).selectExpr("id", "id * 2 AS age")
    plan = get_query_plan(reshape.pivot_features(subjects_df, long_df, "id"))
    shuffles = [
        node for node in plan.split("\n\n") if ") Exchange" in node.partition("\n")[0]
    ]
    assert " AS a#" in plan and shuffles and not any(" a#" in node for node in shuffles)
    assert "Window" not in plan


def test_matrix_with_over_ten_thousand_features_round_trips(spark):
    feature_rows = [(i % 3, f"feature {i}", float(i)) for i in range(10_050)]
    wide_df = reshape.pivot_features(
        spark.range(3),
        create_local_dataframe(spark, feature_rows, LONG_FORMAT_SCHEMA),
        "id",
    )
    assert_rows(
        reshape.unpivot_features(materialize(wide_df, "test"), ["id"]), feature_rows
    )
