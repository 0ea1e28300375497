"""A seeded hash of a key that other engines can reproduce.

The first 15 hex digits of md5('<seed>:<key>') as a BIGINT.  It orders rows
reproducibly for a seed, independent of partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column, seed: int | str | Column) -> Column:
    prefix = F.concat(seed, F.lit(":")) if isinstance(seed, Column) else F.lit(f"{seed}:")
    digest = F.md5(F.concat(prefix, key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
