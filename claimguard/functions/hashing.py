"""Seeded hashes that are stable under any partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def seeded_digest(seed: int, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' || key``.

    The digest depends only on the seed and the key, so a random-looking
    order built from it is reproducible whatever the layout of the data.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def seeded_unit(seed: int, key: Column | str) -> Column:
    """A number in [0, 1) derived from the seeded digest (first 13 hex digits)."""
    head = F.substring(seeded_digest(seed, key), 1, 13)
    return F.conv(head, 16, 10).cast("double") / float(16 ** 13)
