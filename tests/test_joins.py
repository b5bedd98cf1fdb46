import pytest
from pyspark.sql import functions as F

from cohortloom.operators import joins
from cohortloom.operators.frames import collect_bounded, create_local_dataframe
from cohortloom.operators.sizing import BROADCAST_BYTES, is_auto_broadcastable
from cohortloom.scratch import materialize
from tests.support import LARGE_INPUT_CONF, assert_rows, get_query_plan, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 50% of rows are duplicates with key 7 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 > 1 THEN id % 500 END AS key"
    return spark.range(0, 20_000, 1, 16).selectExpr(
        key_expr, "IF(id % 2 = 0, 0, id) AS payload"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(400).selectExpr("int(id) AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, how):
    expected = skewed.join(lookup, "key", how).collect()
    with settings(spark, LARGE_INPUT_CONF):
        salted_df = joins.join_lookup(skewed, lookup, ["key"], how)
        assert "_salt" in get_query_plan(salted_df)
        assert_rows(salted_df, expected)


def test_hot_key_is_distributed_across_partitions(spark, skewed, lookup):
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = joins.join_lookup(skewed, lookup, ["key"], "left")
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(sizes) < 0.3 * sum(sizes)


def test_hot_key_detection_has_no_key_limit(spark):
    df = spark.range(6000).selectExpr("id % 600 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert len(joins.find_hot_key_hashes(df, ["key"])) == 600


def test_range_pruning_skips_rows_between_distant_ranges(spark):
    ranges_df = create_local_dataframe(
        spark, [(3, 3), (9000, 9001), (9990, 9990), (None, 5)], "a long, b long"
    )
    with settings(spark, LARGE_INPUT_CONF):
        pruned_df = joins.prune_by_ranges(spark.range(10_000), "id", ranges_df)
        assert_rows(pruned_df, [(3,), (9000,), (9001,), (9990,)])
        assert (
            joins.prune_by_ranges(spark.range(9), "id", ranges_df.limit(1)).count() == 1
        )
        assert (
            joins.prune_by_ranges(spark.range(9), "id", ranges_df.limit(0)).count() == 0
        )


@pytest.mark.parametrize(
    "key", ["{}", "timestampadd(HOUR, {}, TIMESTAMP_NTZ '2150-01-01')"]
)
def test_nearby_ranges_are_merged_before_pushdown(spark, key):
    history_df = materialize(
        spark.range(3000).selectExpr(f"{key.format('id')} AS at"), "test"
    )
    bounds = [(0, 5), (24, 1000), (48, 99), (2400, 2400)]
    ranges_df = create_local_dataframe(spark, bounds, "a long, b long").selectExpr(
        *map(key.format, "ab")
    )
    with settings(spark, LARGE_INPUT_CONF):
        pruned_df = joins.prune_by_ranges(history_df, "at", ranges_df)
        assert pruned_df.count() == 1002
        assert get_query_plan(pruned_df).count("LessThanOrEqual(at") == 2


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, skewed, lookup
):
    large_lookup_df = lookup.withColumn("name", F.repeat("name", 500))
    with settings(spark, LARGE_INPUT_CONF | {BROADCAST_BYTES: "50000"}):
        assert "BroadcastHashJoin" in get_query_plan(
            joins.join_lookup(skewed, lookup, ["key"])
        )
        assert "Broadcast" not in get_query_plan(
            joins.join_lookup(skewed, large_lookup_df, ["key"])
        )


def test_aqe_preserves_broadcast_of_underestimated_lookup(spark, skewed):
    lookup_df = (
        spark.range(3000)
        .groupBy(F.expr("id % 3000 AS key"))
        .agg(F.max("id").alias("top"))
    )
    with settings(
        spark,
        LARGE_INPUT_CONF
        | {BROADCAST_BYTES: "1000000", BROADCAST_THRESHOLD_KEY: "50000"},
    ):
        assert is_auto_broadcastable(lookup_df)
        totals_df = (
            joins.join_lookup(skewed, lookup_df, ["key"])
            .groupBy("key")
            .sum("payload", "top")
        )
        totals_df.collect()
    assert "SortMergeJoin" not in get_query_plan(totals_df)


def test_large_lookup_is_pruned_to_referenced_keys(spark, lookup):
    df = create_local_dataframe(spark, [(3,), (3,), (999,), (None,)], "key int")
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows(joins.prune_lookup(lookup, df, "key"), [(3, "3")])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
