"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Pairs are found with signature trees. A single tree over the corpus would prune nothing, since all
bits of its upper nodes would be set. Spark therefore partitions the sets into cells of bounded
size, such that any two similar sets share at least one cell, and builds one tree per cell:

1. Documents with identical sets are deduplicated to one representative.
2. Similar sets are guaranteed to share one of their ``blocking_keys``. Documents sharing a key are
   assigned to the neighbourhood of the one with the smallest id, the leader.
3. Small neighbourhoods share a cell. A large one is split into tiles, with one cell per tile pair.

Shingles are compared by their 64-bit hashes. Nothing else is approximate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import to_list_array
from cohortloom.llm.components import connected_components
from cohortloom.llm.shingles import (
    compute_frequency_levels,
    blocking_keys,
    shingle_sets,
)
from cohortloom.llm.signature_tree import SignatureTree
from cohortloom.llm.tasks import select_id_and_text, map_texts
from cohortloom.operators.joins import broadcast_or_salted_join, semi_join
from cohortloom.scratch import materialize

# A set's weight is its shingle count plus this overhead, which bounds both sets and bytes per tile.
_SET_WEIGHT = 1000
_SHARED_CELLS_PER_TILE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words`` and the Jaccard ``threshold`` at which two documents match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


class JaccardJoin:
    """Find similar documents in ``docs``, as connected components or as pairs.

    A document with no words or a null id matches nothing. Duplicate rows produce duplicate results.
    Each id should identify one text; if texts share an id, a match on one may apply to the others.
    ``tile_weight`` bounds memory per task and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        tile_weight: int = 1 << 19,
    ) -> None:
        docs = select_id_and_text(docs)
        self._similarity = similarity
        self._tile_weight = tile_weight
        self._profiles = materialize(_profiles(docs, similarity), "set-profiles")
        eligible = self._profiles.filter(F.col("digest").isNotNull())
        representatives = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        self._representatives = materialize(representatives, "representatives")
        representative_ids = self._representatives.select(
            F.col("representative").alias("doc_id")
        )
        self._members = _build_neighbourhoods(semi_join(eligible, representative_ids))
        texts = semi_join(docs, self._members.select("doc_id").distinct()).distinct()
        self._texts = materialize(texts, "neighbour-texts")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative``.

        The representative is the smallest id with the same shingle set.
        """
        # Fall back to the id for rows without a digest to avoid skew on the null join key.
        join_key = F.coalesce("digest", F.col("doc_id").cast("string").cast("binary"))
        profiles = self._profiles.select(
            "doc_id", "n_shingles", join_key.alias("digest")
        )
        return broadcast_or_salted_join(
            profiles, self._representatives, ["digest"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("representative", "doc_id").alias("representative"),
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: ``left_id`` < ``right_id``, and ``similarity``.

        The pair count is quadratic in the number of near-duplicates; ``classes`` avoids listing them.
        """
        small_cells, large_members = self._split_by_weight()
        cells = small_cells.unionByName(
            self._tile_pairs(large_members.withColumn("settled", F.lit(False)))
        )
        schema = "left_id bigint, right_id bigint, similarity double"
        return self._in_cells(cells, _find_similar_pairs, schema).distinct()

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest reachable id).

        A large neighbourhood is first searched within random tiles, which takes linear time and
        connects large clusters of near-duplicates. Its largest component is then marked
        ``settled``, and only pairs with a set outside that component remain to be searched.
        """
        small_cells, large_members = self._split_by_weight()
        roots = connected_components(
            self._merges(small_cells.unionByName(self._random_tiles(large_members)))
        )
        if not large_members.isEmpty():
            remaining_cells = self._tile_pairs(
                _flag_heaviest_component(
                    _with_component_labels(large_members, roots, "doc_id")
                )
            )
            roots = connected_components(roots.union(self._merges(remaining_cells)))
        labelled = _with_component_labels(self.membership(), roots, "representative")
        return labelled.select(
            "doc_id", "n_shingles", F.col("label").alias("component_id")
        )

    def _split_by_weight(self) -> tuple[DataFrame, DataFrame]:
        """Return the cell assignments of small neighbourhoods and the members of large ones."""
        members = self._members.withColumn("label", F.col("doc_id"))
        is_small = F.col("total") <= self._tile_weight
        small_weight = members.filter(is_small).agg(F.sum("weight")).first()[0] or 0
        num_cells = 1 + _SHARED_CELLS_PER_TILE * small_weight // self._tile_weight
        cell = F.pmod(F.xxhash64("leader"), F.lit(num_cells))
        return _assign_cells(members.filter(is_small), cell), members.filter(~is_small)

    def _tiles_for(self, weight: Column) -> Column:
        return F.ceil(weight / self._tile_weight)

    def _random_tiles(self, members: DataFrame) -> DataFrame:
        """Hash each member to two tiles of its neighbourhood so that the tiles overlap."""
        num_tiles = self._tiles_for(2 * F.col("total"))
        tile_ids = [
            F.pmod(F.xxhash64("doc_id", "leader", F.lit(seed)), num_tiles)
            for seed in range(2)
        ]
        tiled = members.withColumn("tile", F.explode(F.array(tile_ids)))
        return _assign_cells(tiled, F.xxhash64("leader", "tile"))

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign cells that cover every pair in a neighbourhood, unless both are ``settled``.

        Tiles of unsettled members are numbered first, and each is paired with every tile.
        """
        is_settled = F.col("settled")
        num_open_tiles = F.col("open_tiles")
        num_tiles = F.col("tiles")
        open_count = self._tiles_for(
            F.sum(F.when(is_settled, 0).otherwise(F.col("weight")))
        )
        settled_count = self._tiles_for(
            F.sum(F.when(is_settled, F.col("weight")).otherwise(0))
        )
        tile_counts = members.groupBy("leader").agg(
            open_count.alias("open_tiles"), (open_count + settled_count).alias("tiles")
        )
        doc_hash = F.xxhash64("doc_id")
        settled_tile = num_open_tiles + F.pmod(doc_hash, num_tiles - num_open_tiles)
        partner_tiles = F.sequence(
            F.lit(0), F.when(is_settled, num_open_tiles).otherwise(num_tiles) - 1
        )
        paired = (
            broadcast_or_salted_join(
                members, tile_counts.filter(num_open_tiles > 0), ["leader"]
            )
            .withColumn(
                "tile",
                F.when(is_settled, settled_tile).otherwise(
                    F.pmod(doc_hash, num_open_tiles)
                ),
            )
            .withColumn("partner", F.explode(partner_tiles))
        )
        cell = F.xxhash64(
            "leader", F.least("tile", "partner"), F.greatest("tile", "partner")
        )
        return _assign_cells(paired, cell)

    def _merges(self, cells: DataFrame) -> DataFrame:
        return self._in_cells(
            cells, _merge_component_labels, "node bigint, root bigint"
        )

    def _in_cells(
        self,
        cells: DataFrame,
        search: Callable[[SimilarityConfig, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        search_cell = partial(search, self._similarity)
        by_cell = cells.join(self._texts, "doc_id").groupBy("cell")
        return by_cell.applyInArrow(lambda cell: search_cell(cell), schema)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Documents with no words or a null id are always kept, as are duplicates of a retained row.
    """
    duplicates = (
        JaccardJoin(docs, similarity).classes().filter("doc_id != component_id")
    )
    duplicates = materialize(duplicates.select("doc_id"), "near-duplicates")
    return broadcast_or_salted_join(docs, duplicates, ["doc_id"], "left_anti")


def _profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, digest and blocking keys of each row's shingle set."""
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(docs, similarity.words)
    )

    def profile_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], similarity.words)
        sizes = np.diff(offsets)
        digests = [
            blake2b(s, digest_size=16).digest()
            for s in np.split(shingles, offsets[1:-1])
        ]
        is_ineligible = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        keys, key_offsets = blocking_keys(
            shingles, offsets, frequency_levels.value, similarity.fraction
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary(), mask=is_ineligible),
            "keys": to_list_array(keys.view(np.int64), key_offsets),
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"
    return map_texts(docs, profile_batch, schema)


def _build_neighbourhoods(profiles: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id``, set ``weight`` and neighbourhood ``total`` for each member."""
    postings = profiles.select("doc_id", F.explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("count"),
    )
    shared_keys = materialize(key_stats.filter("leader < last"), "shared-keys")
    # Most shared keys have only two documents, already given by min and max; only join the rest.
    min_max_members = shared_keys.select(
        "leader", F.explode(F.array("leader", "last")).alias("doc_id")
    )
    joined_members = broadcast_or_salted_join(
        postings, shared_keys.filter("count > 2").select("key", "leader"), ["key"]
    )
    weights = profiles.select(
        "doc_id", (F.col("n_shingles") + _SET_WEIGHT).alias("weight")
    )
    members = (
        min_max_members.unionByName(joined_members.drop("key"))
        .distinct()
        .join(weights.distinct(), "doc_id")
    )
    members = materialize(members, "neighbours")
    totals = members.groupBy("leader").agg(F.sum("weight").alias("total"))
    return materialize(
        broadcast_or_salted_join(members, totals, ["leader"]), "neighbourhoods"
    )


def _assign_cells(members: DataFrame, cell: Column) -> DataFrame:
    return members.select(cell.alias("cell"), "doc_id", "label").distinct()


def _with_component_labels(df: DataFrame, roots: DataFrame, join_key: str) -> DataFrame:
    joined = broadcast_or_salted_join(
        df, roots.toDF(join_key, "root"), [join_key], "left"
    )
    return joined.withColumn("label", F.coalesce("root", join_key)).drop("root")


def _flag_heaviest_component(members: DataFrame) -> DataFrame:
    """Flag the members that belong to the heaviest component of their neighbourhood."""
    weights = members.groupBy("leader", "label").agg(F.sum("weight").alias("weight"))
    heaviest = F.max(F.struct("weight", "label"))["label"].alias("heaviest")
    joined = broadcast_or_salted_join(
        members, weights.groupBy("leader").agg(heaviest), ["leader"]
    )
    return materialize(
        joined.withColumn("settled", F.expr("label = heaviest")), "settled"
    )


def _find_similar_pairs(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    ids = cell["doc_id"].to_pylist()
    tree = SignatureTree(*shingle_sets(cell["text"], similarity.words))
    pairs = [
        (*sorted((ids[left], ids[right])), float(score))
        for left, right, score in tree.links(similarity.fraction)
        if ids[left] != ids[right]
    ]
    pair_type = pa.struct(
        {"left_id": pa.int64(), "right_id": pa.int64(), "similarity": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(pairs, pair_type))


def _merge_component_labels(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    old_labels = cell["label"].to_numpy()
    tree = SignatureTree(*shingle_sets(cell["text"], similarity.words))
    new_labels = tree.merged(old_labels, similarity.fraction)
    return pa.table(
        {
            "node": old_labels[old_labels != new_labels],
            "root": new_labels[old_labels != new_labels],
        }
    )
