"""Text features as long tables: one row per (document, term).

Sparse features stay relational: (keys..., id, term, value).  Document
frequencies are partial aggregations on ``term`` (map-side combine, so a hot
term costs one row per map task before the shuffle); weights meet their IDF
through an equi-join on ``term`` that adaptive execution turns into a
broadcast join when the vocabulary is small and splits when a term is hot.

``keys`` name an optional scope: every statistic is computed separately per
value of the keys (for example per arrival second of a stream), with no
driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexis.operators.vectors import sparse_entries
from lexis.session import broadcast_small, new_run_dir


def counted(tokens: Column) -> Column:
    """Array of (term, count) for the different tokens of a list.

    Counting stays inside the row, so it needs no shuffle and no table of all
    terms in a task.  Equal tokens lie side by side once sorted; a run of them
    ends where the next token differs.
    """
    def runs(sorted_tokens: Column) -> Column:
        n = F.size(sorted_tokens)
        ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | (F.get(sorted_tokens, i) != F.get(sorted_tokens, i - 1)))
        # One-element arrays name a value, which would else be built again for every token.
        return F.flatten(F.transform(F.array(ends), lambda e: F.transform(e, lambda end, i: F.struct(
            F.get(sorted_tokens, end - 1).alias("term"), (end - F.coalesce(F.get(e, i - 1), F.lit(0))).cast("long").alias("count")))))

    return F.flatten(F.transform(F.filter(F.array(F.sort_array(tokens)), lambda t: F.size(t) > 0), runs))


def term_counts(docs: DataFrame, id_col: str, tokens: Column, keys: Sequence[str] = (),
                carry: Sequence[str] = ()) -> DataFrame:
    """(keys, id, carry..., term, count) for every token of every document; a document is one row."""
    return docs.select(*keys, id_col, *carry, F.inline(counted(tokens)))


def document_totals(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, n_docs): number of documents per scope, including empty ones."""
    keys = list(keys)
    if keys:
        return docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_docs"))
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    if keys:
        return left.join(right, keys, how)
    return left.crossJoin(right)  # right is a single-row table of scope totals


def smooth_idf(counts: DataFrame, docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, term, doc_freq, idf) with idf = ln((N+1)/(df+1)) + 1 (smoothed, plus one)."""
    keys = list(keys)
    df = counts.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("doc_freq"))
    out = _join_keys(df, document_totals(docs, keys), keys)
    return out.select(*keys, "term", "doc_freq",
                      (F.log((F.col("n_docs") + 1) / (F.col("doc_freq") + 1)) + 1).alias("idf"))


def min_df_idf(counts: DataFrame, docs: DataFrame, min_doc_freq: int, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, term, doc_freq, idf) with idf = ln((N+1)/(df+1)), or 0 below min_doc_freq."""
    keys = list(keys)
    df = counts.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("doc_freq"))
    out = _join_keys(df, document_totals(docs, keys), keys)
    idf = F.when(F.col("doc_freq") >= min_doc_freq,
                 F.log((F.col("n_docs") + 1) / (F.col("doc_freq") + 1))).otherwise(F.lit(0.0))
    return out.select(*keys, "term", "doc_freq", idf.alias("idf"))


def _with_idf(counts: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` with ``idf``, of the terms that have one.  A small stored vocabulary goes to the counts, which then stay where they are."""
    known = idf.select(*keys, "term", "idf")
    return counts.join(known if keys else broadcast_small(known), keys + ["term"])


def l2_normalized_tfidf(counts: DataFrame, idf: DataFrame, id_col: str, keys: Sequence[str] = (),
                        carry: Sequence[str] = ()) -> DataFrame:
    """(keys, id, carry..., term, weight): count * idf scaled to unit length per document.

    Terms absent from ``idf`` are dropped before the norm is taken; a document
    left with no term disappears here and must be joined back by the caller.
    """
    keys, carry = list(keys), list(carry)
    raw = _with_idf(counts, idf, keys).withColumn("w", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*keys, id_col)))
    weighted = raw.withColumn("_norm", norm)
    return weighted.select(*keys, id_col, *carry, "term",
                           F.when(F.col("_norm") > 0, F.col("w") / F.col("_norm")).otherwise(F.lit(0.0)).alias("weight"))


def idf_weighted(counts: DataFrame, idf: DataFrame, id_col: str, keys: Sequence[str] = (),
                 carry: Sequence[str] = ()) -> DataFrame:
    """(keys, id, carry..., term, weight) = count * idf, no normalisation; unknown terms dropped."""
    keys, carry = list(keys), list(carry)
    return _with_idf(counts, idf, keys).select(*keys, id_col, *carry, "term", (F.col("count") * F.col("idf")).alias("weight"))


def pruned_vocabulary(counts: DataFrame, min_doc_freq: int, max_size: int,
                      keys: Sequence[str] = ()) -> DataFrame:
    """(keys, token, doc_freq, total_count, rank) of terms in >= min_doc_freq documents.

    Kept terms are ranked by total count descending, then by the term in
    code-point order, and only the first ``max_size`` stay.  The ranking
    window only sees terms that passed the frequency filter and is split by
    scope; within one scope Spark sorts it with spilling, which is the price
    of an exact, tie-stable cut.
    """
    keys = list(keys)
    stats = counts.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                              F.sum("count").alias("total_count"))
    kept = stats.where(F.col("doc_freq") >= min_doc_freq)
    # Candidate pre-selection: within a hash shard of the terms, only the
    # shard's own top max_size can be in the global top max_size, so every
    # window below stays bounded by max_size rows per shard and scope.
    shards = 64
    shard_rank = Window.partitionBy(*keys, F.abs(F.hash("term")) % shards) \
        .orderBy(F.col("total_count").desc(), F.col("term"))
    top = kept.withColumn("_r", F.row_number().over(shard_rank)).where(F.col("_r") <= max_size).drop("_r")
    rank = Window.partitionBy(*keys).orderBy(F.col("total_count").desc(), F.col("term"))
    ranked = top.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= max_size)
    return ranked.select(*keys, F.col("term").alias("token"), "doc_freq", "total_count",
                         F.col("rank").cast("int").alias("rank"))


def hashed_counts(docs: DataFrame, id_col: str, tokens: Column, num_buckets: int,
                  keys: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """(keys, id, carry..., term=bucket INT, count) of tokens in hash buckets, by Spark ML's HashingTF.

    Ids are unique within their keys.  The hashed rows are stored once.
    """
    kept = [*keys, id_col, *carry]
    hashed = HashingTF(inputCol="_tokens", outputCol="_v", numFeatures=num_buckets).transform(docs.select(*kept, tokens.alias("_tokens"))).drop("_tokens")
    path = new_run_dir(docs.sparkSession, "hashed")
    hashed.write.parquet(path)
    return sparse_entries(path, hashed, "_v").select(*kept, F.col("place").alias("term"), F.col("value").cast("long").alias("count"))
