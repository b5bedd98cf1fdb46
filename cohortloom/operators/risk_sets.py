"""Risk-set sampling: for each case, sample a control who was at risk on the case's index date.

Joining every case to everyone at risk would be quadratic. Instead, the calendar is divided into
aligned dyadic blocks of 1, 2, 4, ... days, and each at-risk period is split into the fewest such
blocks. A day falls in one block of each length, and those blocks' members form its exact risk
set, without duplicates. Sampling picks a block weighted by size, then a member by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.chance import seeded_hash, uniform_choice
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranks import add_random_position, exclusive_running_sum
from cohortloom.operators.temporal import INDEX_DATE

# A block at level k covers the 2^k days for which day_number >> k equals the block number.
_BLOCK_KEY = ["level", "block"]
_MAX_LEVEL = 31


def sample_controls(cases: DataFrame, at_risk: DataFrame, seed: int) -> DataFrame:
    """Add the exact ``risk_set_size`` and a uniformly sampled ``control_id`` to each case.

    ``cases`` has ``case_id`` and ``index_date``. ``at_risk`` has one row per ``control_id`` with
    its ``first_day`` and ``last_day`` at risk, both inclusive. Draws are independent.
    """
    members = _split_into_dyadic_blocks(at_risk)
    block_sizes = members.groupBy(_BLOCK_KEY).agg(F.count("*").alias("size"))
    blocks_by_day = (
        cases.select(INDEX_DATE)
        .distinct()
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_LEVEL))))
        .withColumn("block", F.expr(f"bigint(unix_date({INDEX_DATE})) >> level"))
        .join(block_sizes, _BLOCK_KEY)
        .withColumn("offset", exclusive_running_sum("size", [INDEX_DATE], "level"))
        .groupBy(INDEX_DATE)
        .agg(
            F.sum("size").alias("risk_set_size"),
            F.collect_list(F.struct("offset", *_BLOCK_KEY)).alias("blocks"),
        )
    )
    sampled_idx = F.col("pick")
    draws = (
        join_lookup(cases, blocks_by_day, [INDEX_DATE], "left")
        .withColumn("pick", uniform_choice("case_id", F.col("risk_set_size"), seed))
        .withColumn(
            "drawn",
            F.array_max(F.filter("blocks", lambda b: b["offset"] <= sampled_idx)),
        )
        .select(
            "case_id",
            INDEX_DATE,
            F.coalesce("risk_set_size", F.lit(0)).alias("risk_set_size"),
            "drawn.level",
            "drawn.block",
            # Cases with an empty risk set never match; use their ids to avoid null-key skew.
            F.coalesce(sampled_idx - F.col("drawn.offset"), "case_id").alias(
                "position"
            ),
        )
    )
    ranked_members = add_random_position(
        members, _BLOCK_KEY, "control_id", seeded_hash("control_id", seed)
    )
    return draws.join(ranked_members, [*_BLOCK_KEY, "position"], "left").select(
        "case_id", INDEX_DATE, "risk_set_size", "control_id"
    )


def _split_into_dyadic_blocks(at_risk: DataFrame) -> DataFrame:
    """Return the blocks, at most two per level, that exactly cover each control's at-risk period.

    Among the complete blocks that fit at a level, only the first and last can lack the sibling
    needed to merge into a block at the next level.
    """
    intervals = at_risk.filter(F.col("first_day") <= F.col("last_day")).selectExpr(
        "control_id",
        "bigint(unix_date(first_day)) AS start",
        "bigint(unix_date(last_day)) + 1 AS stop",
    )
    max_level = F.ceil(F.log2(F.col("stop") - F.col("start"))).cast("int")
    first, last = F.col("first"), F.col("last")
    return (
        intervals.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .selectExpr(
            "*", "((start - 1) >> level) + 1 AS first", "(stop >> level) - 1 AS last"
        )
        .filter(first <= last)
        .select(
            "control_id",
            "level",
            F.explode(
                F.array(F.when(first % 2 != 0, first), F.when(last % 2 == 0, last))
            ),
        )
        .toDF("control_id", *_BLOCK_KEY)
        .dropna()
    )
