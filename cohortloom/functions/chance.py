"""Random choices that depend only on a seed and a row's key, never on row order or retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEEDED_HASH_BITS = 60


def seeded_hash(key: str, seed: int) -> Column:
    """A number of ``LOT_BITS`` bits by which to shuffle keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - SEEDED_HASH_BITS)


def portable_seeded_hash(key: str, seed: int) -> Column:
    """A slower ``lot`` that any other tool can repeat: the start of the MD5 of ``<seed>:<key>``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(digest.substr(1, SEEDED_HASH_BITS // 4), 16, 10).cast("bigint")


def uniform_choice(key: str, choices: Column | int, seed: int) -> Column:
    """A number from 0 to ``choices - 1``, independent between keys; null without any choice."""
    return F.when(F.lit(choices) > 0, F.pmod(seeded_hash(key, seed), F.lit(choices)))
