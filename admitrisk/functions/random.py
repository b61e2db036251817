"""Reproducible per-row random numbers that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def seeded_uniform(key: Column | str, seed: int | str) -> Column:
    """A uniform number in [0, 1) fixed by ``seed`` and the row's key.

    The first 13 hex digits of ``md5('<seed>:<key>')`` divided by 2^52.  Unlike
    ``rand()`` the value does not depend on the row's partition or position, so a
    re-run or a recomputed task gives the same number.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(_TWO_52)
