import pytest
from pyspark.errors import AnalysisException

from cohortloom import Tables, open_tables
from cohortloom.plans import hospital
from cohortloom.sources.tables import MissingInputError
from tests.support import assert_rows


def test_missing_parquet_column_raises_instead_of_reading_as_null(
    spark, example, tmp_path
):
    lab_events_df = open_tables(spark, example)["labevents"]
    lab_events_df.withColumnRenamed("valuenum", "value").write.parquet(
        f"{tmp_path}/labevents.parquet"
    )
    with pytest.raises(AnalysisException, match="valuenum"):
        hospital.lookback_lab_features(spark, [tmp_path, example])


def test_reads_partitioned_parquet_with_int_ids_and_column_subset(
    spark, example, tmp_path
):
    lab_events_df = open_tables(spark, example)["labevents"]
    projected_df = lab_events_df.selectExpr(
        "int(subject_id) AS SUBJECT_ID", "itemid", "charttime", "valuenum"
    )
    projected_df.write.partitionBy("itemid").parquet(f"{tmp_path}/labevents.parquet")
    assert_rows(
        hospital.lookback_lab_features(spark, [tmp_path, example]),
        hospital.lookback_lab_features(spark, example),
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for source in (tmp_path, Tables()):
        with pytest.raises(MissingInputError, match="admissions"):
            hospital.latest_admission_index(spark, source)
