"""Deterministic train/test splits keyed on a seeded hash of the row id.

``hash_split`` cuts the hash range at the cumulative weights.  ``holdout``
holds out exactly ceil(fraction * n) rows per group: the rows with the
largest (hash, id).  Finding that cut-off never sorts or windows the data
itself: two passes of bounded histograms (the top and then the bottom 16 bits
of the hash, at most 65,536 rows per group each) locate the exact hash value
at the boundary, and only the rows sharing that single value are ranked by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexis.functions.hashing import split_hash
from lexis.session import materialize

TWO_32 = 4294967296


def hash_split(df: DataFrame, id_col: str, seed: int, train_share: float = 0.8) -> DataFrame:
    """Add ``split`` = 'train' when the seeded hash is below train_share * 2^32."""
    h = split_hash(seed, id_col)
    return df.withColumn("split", F.when(h < F.lit(train_share * TWO_32), "train").otherwise("test"))


def _cut(hist: DataFrame, keys: list[str], level: str, need: str) -> DataFrame:
    """Walk a histogram from the top and find the bucket holding the need-th row."""
    order = Window.partitionBy(*keys).orderBy(F.col(level).desc())
    running = F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_cum = hist.withColumn("_cum", running)
    return with_cum.where((F.col("_cum") - F.col("count") < F.col(need)) & (F.col("_cum") >= F.col(need))) \
        .select(*keys, F.col(level), (F.col(need) - (F.col("_cum") - F.col("count"))).alias(need + "_in"))


def holdout(df: DataFrame, id_col: str, seed: int, test_size: float = 0.2,
            by: Sequence[str] = ()) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_size * n) rows per group of ``by``.

    The held-out rows are those with the largest (split hash, id).  The result
    does not depend on partitioning or row order.
    """
    keys = list(by)
    if not keys:
        df = df.withColumn("_g", F.lit(0))
        keys = ["_g"]
    d = df.withColumn("_h", split_hash(seed, id_col)).withColumn("_hi", F.shiftright("_h", 16))
    slim = d.select(*keys, "_h", "_hi", F.col(id_col).alias("_id"))

    # Pass 1: bucket of the top 16 bits.
    hist1 = slim.groupBy(*keys, "_hi").count()
    hist1 = hist1.withColumn("_need", F.ceil(F.sum("count").over(Window.partitionBy(*keys)) * F.lit(test_size)))
    cut1 = _cut(hist1, keys, "_hi", "_need")  # keys, _hi, _need_in

    # Pass 2: exact hash value inside that bucket.
    hist2 = slim.join(cut1, keys + ["_hi"]).groupBy(*keys, "_h", "_need_in").count()
    cut2 = _cut(hist2.withColumnRenamed("_need_in", "_need2"), keys, "_h", "_need2")  # keys, _h, _need2_in

    # Pass 3: rows sharing the boundary hash value, ranked by id.
    ties = slim.join(cut2, keys + ["_h"])
    rank = Window.partitionBy(*keys).orderBy(F.col("_id").desc())
    cut3 = (ties.withColumn("_rn", F.row_number().over(rank))
            .where(F.col("_rn") == F.col("_need2_in"))
            .select(*keys, F.col("_h").alias("_hcut"), F.col("_id").alias("_pcut")))

    # The cut-off table has one row per group; storing it keeps the three
    # histogram passes out of every later plan that uses the split.
    out = d.join(materialize(cut3), keys, "left")
    is_test = F.coalesce(
        (F.col("_h") > F.col("_hcut")) | ((F.col("_h") == F.col("_hcut")) & (F.col(id_col) >= F.col("_pcut"))),
        F.lit(False),
    )
    drop = ["_h", "_hi", "_hcut", "_pcut"] + (["_g"] if keys == ["_g"] else [])
    return out.withColumn("is_test", is_test).drop(*drop)
