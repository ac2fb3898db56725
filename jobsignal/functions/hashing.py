"""Portable seeded hash: the same integer in Spark and in plain SQL engines.

H(salt, key) is the first eight hex digits of md5(salt || '|' || key) read as
an unsigned 32-bit integer. It replaces row-order-dependent random draws, so
noise and splits do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(salt: str, key: Column | str) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + "|"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
