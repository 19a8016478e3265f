"""Mix sources to target weights by systematic sampling.

Every document is expected to appear target / source size times.  Along each
source the expectations are summed up, one random offset is added, and a
document is taken once for each whole number that the sum passes at it.  So a
source's number of copies is exact, and ordering by size keeps its number of
words within about one long document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.llm.common import Scratch, add_rank
from lexis.session import broadcast_small
from lexis.sources.tables import table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix against all documents, and the most that a source may repeat.
SHARE, MOST = 1.5, 2.0


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Targets follow the weights and sum to ``share`` of all sizes.  None is
    above ``most`` times its source; what that leaves over goes to the others
    by weight.  Sources are taken in the order of size per weight: as long as
    the level reached without the earlier, full ones covers a source, it is
    full too, and the highest level holds for the rest.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.col("source_size") * most
    weighed = sizes.withColumn(
        "_w", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    earlier = everything.orderBy(full / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * min(share, most) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    level = left / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(earlier), F.lit(0.0)))
    return weighed.withColumn("_level", level).select(
        "source", "source_size", F.least(full, F.max("_level").over(everything) * F.col("_w")).alias("target"))


def mix_sources(scratch: Scratch, docs: DataFrame, seed: int = 11, **targets) -> DataFrame:
    """Add source_size, target and copies to rows with doc_id, source and size.

    Null sources form one source.  A document of size 0 gets its copies like
    any other; a source of nothing else keeps each once.  Rows that repeat a
    doc_id are separate documents.  Other columns pass through, and columns
    with the names that are added are replaced.
    """
    ranked = add_rank(scratch, docs.drop("source_size", "target", "copies", "rank"), ["source"], ["size", "doc_id"])
    sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = broadcast_small(source_targets(sizes, **targets).withColumnRenamed("source", "_source"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(1 << 20)
    passed = F.floor(share * (F.col("rank") + 1) + offset) - F.floor(share * F.col("rank") + offset)
    return ranked.join(goals, ranked.source.eqNullSafe(goals._source)).withColumn("copies", passed).drop("rank", "_source")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(Scratch(spark, "mix"), docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    Only ids and sizes are ranked; the texts wait for the number of copies.
    Rows that repeat a doc_id within a source, at one size, are taken equally
    often.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), F.struct("doc_id", "source", word_count(F.col("text")).alias("size")).alias("_key"))
    copies = mix_sources(Scratch(docs.sparkSession, "mix"), keyed.select("_key.*").distinct()).where("copies > 0")
    taken = keyed.join(copies.select(F.struct("doc_id", "source", "size").alias("_key"), "copies"), "_key")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
