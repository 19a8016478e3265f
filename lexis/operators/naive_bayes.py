"""Multinomial Naive Bayes as joins and aggregations.

The model is a long table (keys..., label, term, log_prob) plus a class table
(keys..., label, n_c, log_prior, tie).  Fitting is two grouped sums; scoring
joins each document's (term, weight) rows with the model on ``term``, sums per
(document, label) and keeps the best label per document with a ``max`` over a
struct, so no document's rows ever leave their group.

``tie`` orders the labels for ties: smaller ``tie`` wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexis.operators.features import _join_keys
from lexis.session import broadcast_small


def class_table(examples: DataFrame, keys: Sequence[str] = (), prior: str = "empirical",
                tie: str = "label") -> DataFrame:
    """(keys, label, n_c, log_prior, tie) from labelled examples.

    prior='empirical' gives ln(n_c / N); prior='smoothed' gives ln((n_c + 1) / (N + k)).
    tie='label' breaks score ties towards the smallest label; tie='frequency'
    towards the most frequent label (ties of frequency by the label's text).
    """
    keys = list(keys)
    scope = Window.partitionBy(*keys)
    classes = examples.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_c"))
    n = F.sum("n_c").over(scope)
    k = F.count(F.lit(1)).over(scope)
    if prior == "empirical":
        log_prior = F.log(F.col("n_c") / n)
    else:
        log_prior = F.log((F.col("n_c") + 1) / (n + k))
    if tie == "label":
        order = Window.partitionBy(*keys).orderBy(F.col("label"))
    else:
        order = Window.partitionBy(*keys).orderBy(F.col("n_c").desc(), F.col("label").cast("string"))
    return classes.withColumn("log_prior", log_prior).withColumn("tie", F.row_number().over(order))


def fit(features: DataFrame, examples: DataFrame, vocabulary: DataFrame, id_col: str,
        keys: Sequence[str] = (), alpha: float = 1.0, prior: str = "empirical",
        tie: str = "label", num_features: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit multinomial Naive Bayes.

    features: (keys, id, term, value) of training documents; with their label as one more
        column, they need not be joined with the examples.
    examples: (keys, id, label) of all training documents (also those without terms).
    vocabulary: (keys, term) - one row per model term.
    num_features: V in the smoothing denominator; default the vocabulary size.

    Returns (model, classes): model has one row per (label, vocabulary term),
    including terms never seen with that label.
    """
    keys = list(keys)
    labelled = features if "label" in features.columns else features.join(examples.select(*keys, id_col, "label"), keys + [id_col])
    sums = labelled.groupBy(*keys, "label", "term").agg(F.sum("value").alias("s"))
    classes = class_table(examples, keys, prior, tie)
    vocab = vocabulary.select(*keys, "term").distinct()
    if num_features is None:
        sizes = vocab.groupBy(*keys).agg(F.count(F.lit(1)).alias("v")) if keys \
            else vocab.agg(F.count(F.lit(1)).alias("v"))
    else:
        sizes = None
    # Every (label, term) pair: the class table is tiny (one row per label), so
    # this join multiplies the vocabulary by the number of classes only.
    # With scope keys the class table grows with the number of scopes, so the
    # join strategy is left to adaptive execution.
    grid = vocab.join(classes.select(*keys, "label"), keys) if keys \
        else vocab.crossJoin(broadcast_small(classes.select("label")))
    cells = grid.join(sums, keys + ["label", "term"], "left").fillna(0.0, subset=["s"])
    totals = sums.groupBy(*keys, "label").agg(F.sum("s").alias("total"))
    cells = cells.join(totals, keys + ["label"], "left").fillna(0.0, subset=["total"])
    if sizes is not None:
        cells = _join_keys(cells, sizes, keys)
        v = F.col("v")
    else:
        v = F.lit(float(num_features))
    log_prob = F.log((F.col("s") + alpha) / (F.col("total") + alpha * v))
    model = cells.select(*keys, "label", "term", log_prob.alias("log_prob"))
    return model, classes


def class_scores(features: DataFrame, examples: DataFrame, model: DataFrame, classes: DataFrame,
                 id_col: str, keys: Sequence[str] = (), unit: bool = False) -> DataFrame:
    """(keys, id, label, tie, score): the log score of every example for every label.

    features: (keys, id, term, value) of the documents to score (unknown terms
    contribute nothing).  examples: (keys, id) of every document to score; a
    document without known terms is scored by the class priors alone.  With
    ``unit`` the values of a document are scaled to unit length.  That takes no
    pass of its own, as the model holds every known term for every label.
    """
    keys = list(keys)
    dot = F.sum(F.col("value") * F.col("log_prob"))
    if unit:
        length = F.sqrt(F.sum(F.col("value") * F.col("value")))
        dot = F.when(length > 0, dot / length)
    # A small model goes to the documents, so that a document's terms are summed where they are.
    partial = features.join(model if keys else broadcast_small(model), keys + ["term"]) \
        .groupBy(*keys, id_col, "label").agg(dot.alias("dot"))
    base = examples.select(*keys, id_col).join(
        classes.select(*keys, "label", "log_prior", "tie"), keys) if keys else \
        examples.select(id_col).crossJoin(broadcast_small(classes.select("label", "log_prior", "tie")))
    return base.join(partial, keys + [id_col, "label"], "left") \
        .select(*keys, id_col, "label", "tie", (F.col("log_prior") + F.coalesce(F.col("dot"), F.lit(0.0))).alias("score"))


def predict(features: DataFrame, examples: DataFrame, model: DataFrame, classes: DataFrame,
            id_col: str, keys: Sequence[str] = (), unit: bool = False) -> DataFrame:
    """Best label of each document; returns (keys, id, prediction, score), one row per example.

    Takes what ``class_scores`` takes.  Scores are compared rounded to 9
    decimals; ties go to the smaller ``tie``.
    """
    keys = list(keys)
    scored = class_scores(features, examples, model, classes, id_col, keys, unit)
    best = F.max(F.struct(F.round("score", 9).alias("r"), (-F.col("tie")).alias("t"),
                          F.col("score").alias("score"), F.col("label").alias("label")))
    return scored.groupBy(*keys, id_col).agg(best.alias("b")) \
        .select(*keys, id_col, F.col("b.label").alias("prediction"), F.col("b.score").alias("score"))
