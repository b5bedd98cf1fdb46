"""Concept graph traversal using path doubling.

A hierarchy of depth ``d`` takes about ``log2(d)`` joins, and no maximum depth is assumed. Each
iteration is checkpointed to shared storage, so losing an executor recomputes part of one
iteration rather than the whole traversal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.scratch import materialize

_PAIR_KEY = ["source", "target"]


def _checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect metrics in one pass. Metrics must tolerate task retries."""
    observation = Observation()
    observed = df.observe(
        observation, *[value.alias(name) for name, value in metrics.items()]
    )
    return materialize(observed, "walk"), observation.get


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each ``source`` with every other reachable ``target``, given edges with these columns.

    ``fewest`` and ``most`` are the shortest and longest path lengths in edges. ``most`` is null
    if a path touches a cycle, since its length is then unbounded. Self-loops are ignored.
    """
    direct_edges = (
        edges.filter(F.col("source") != F.col("target")).select(_PAIR_KEY).distinct()
    )
    initial_cols = {"fewest": F.lit(1), "most": F.lit(1), "cyclic": F.lit(False)}
    paths, metrics = _checkpoint_paths(direct_edges.withColumns(initial_cols))
    max_hops = 1
    while metrics["fewest"] == max_hops:
        paths, metrics = _checkpoint_paths(_double_paths(paths, max_hops))
        max_hops *= 2
    if metrics["has_cycle"]:
        paths, metrics = _checkpoint_paths(_mark_cyclic(paths))
    while metrics["most"] == max_hops:
        paths, metrics = _checkpoint_paths(_double_paths(paths, max_hops))
        max_hops *= 2
    longest_length = F.when(~F.col("cyclic"), F.col("most"))
    return paths.filter(F.col("source") != F.col("target")).select(
        *_PAIR_KEY, "fewest", longest_length.alias("most")
    )


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, dict]:
    return _checkpoint_with_metrics(
        paths,
        fewest=F.max("fewest"),
        most=F.max(F.when(~F.col("cyclic"), F.col("most"))),
        has_cycle=F.bool_or(F.col("source") == F.col("target")),
    )


def _double_paths(paths: DataFrame, max_hops: int) -> DataFrame:
    """Extend paths of up to ``max_hops`` edges to paths of up to twice that length.

    Every longer path has a prefix of exactly ``max_hops`` edges, so only those are extended.
    """
    prefixes = paths.filter((F.col("most") == max_hops) & ~F.col("cyclic")).select(
        "source", F.col("target").alias("via"), F.col("fewest").alias("head")
    )
    extended = join_lookup(
        prefixes, paths.withColumnRenamed("source", "via"), ["via"]
    ).select(
        *_PAIR_KEY,
        (F.col("head") + F.col("fewest")).alias("fewest"),
        (max_hops + F.col("most")).alias("most"),
        "cyclic",
    )
    return (
        union_all([paths, extended])
        .groupBy(_PAIR_KEY)
        .agg(
            F.min("fewest").alias("fewest"),
            F.max("most").alias("most"),
            F.bool_or("cyclic").alias("cyclic"),
        )
    )


def _mark_cyclic(paths: DataFrame) -> DataFrame:
    """Flag the pairs in a complete transitive closure that have a path through a cycle.

    Nodes in a strongly connected component have the same reachability, so each component is
    represented by its smallest node.
    """
    pairs = paths.select(_PAIR_KEY)
    mutual_pairs = pairs.join(pairs.toDF("target", "source"), _PAIR_KEY, "left_semi")
    cycle_nodes = (
        mutual_pairs.groupBy("source").agg(F.min("target").alias("via")).select("via")
    )
    inbound = join_lookup(
        pairs.toDF("source", "via"), cycle_nodes, ["via"], "left_semi"
    )
    cyclic_pairs = (
        join_lookup(inbound, pairs.toDF("via", "target"), ["via"])
        .select(_PAIR_KEY)
        .distinct()
    )
    flagged = paths.drop("cyclic").join(
        cyclic_pairs.withColumn("cyclic", F.lit(True)), _PAIR_KEY, "left"
    )
    return flagged.withColumn("cyclic", F.col("cyclic").isNotNull())


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its terminal node, given one ``target`` per ``source``.

    Returns each ``source`` with its terminal node as ``target`` and the number of ``hops``. Both
    are null if the chain enters a cycle.
    """
    is_unresolved = F.col("ended_in").isNull()
    initial_chains = edges.select(
        *_PAIR_KEY,
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(None).cast("int").alias("ended_in"),
    )
    chains = materialize(initial_chains, "walk")
    for iteration in count(1):
        successors = chains.toDF("target", "next", "next_hops", "next_ended_in")
        reaches_terminal = F.col("next").isNull() | F.col("next_ended_in").isNotNull()
        extended = join_lookup(
            chains.filter(is_unresolved), successors, ["target"], "left"
        ).select(
            "source",
            F.coalesce("next", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.when(reaches_terminal, iteration).alias("ended_in"),
        )
        chains, metrics = _checkpoint_with_metrics(
            union_all([chains.filter(~is_unresolved), extended]),
            any_open=F.bool_or(is_unresolved),
            last_ending=F.max("ended_in"),
        )
        # A terminating chain has a node at every shorter distance from its terminal node. So if
        # an iteration resolves no chain, all unresolved chains must enter a cycle.
        if not metrics["any_open"] or metrics["last_ending"] != iteration:
            break
    return chains.select(
        "source",
        F.when(~is_unresolved, F.col("target")).alias("target"),
        F.when(~is_unresolved, F.col("hops")).cast("int").alias("hops"),
    )
