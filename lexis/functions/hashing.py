"""The seeded hash that splits tables by row id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_hash(seed: int, id_col: Column | str) -> Column:
    """First eight hex digits of md5('<seed>:<id>') as an unsigned 32-bit integer.

    Depends only on the row's own id, so a split built on it does not change
    with partitioning, row order or the other rows.
    """
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
