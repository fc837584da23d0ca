"""Portable seeded pseudo-random numbers.

``uniform`` maps (seed, salt, key) to [0, 1) with the first 8 hex digits of an
MD5 digest, so a choice depends only on the seed, a name and the row key:
reruns, re-partitioning and other engines give the same draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed, salt: str, key) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2 ** 32)


def hash_order_key(seed, key) -> Column:
    """A 64-bit shuffle key for ``key`` under ``seed`` (ties broken by the key itself)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), key_col)
