"""TF-IDF multinomial Naive Bayes over labelled documents.

The fitted model is the long table (label, term, log_prob, log_prior, idf):
the vocabulary and IDF of the training documents, the class log priors and
one smoothed log probability per (label, vocabulary term).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexis.functions.text import words
from lexis.operators import naive_bayes as nb
from lexis.operators.features import idf_weighted, l2_normalized_tfidf, smooth_idf, term_counts
from lexis.session import materialize


@dataclass
class TfidfNBModel:
    """A fitted model: vocabulary with IDF, classes with priors, and log probabilities."""

    idf: DataFrame       # keys, term, doc_freq, idf
    classes: DataFrame   # keys, label, n_c, log_prior, tie
    log_prob: DataFrame  # keys, label, term, log_prob
    keys: tuple[str, ...] = ()

    def table(self) -> DataFrame:
        """One row per (label, term) with log_prob, log_prior and idf."""
        keys = list(self.keys)
        return self.log_prob.join(self.classes.select(*keys, "label", "log_prior"), keys + ["label"]) \
            .join(self.idf.select(*keys, "term", "idf"), keys + ["term"]) \
            .select(*keys, "label", "term", "log_prob", "log_prior", "idf")


def document_weights(docs: DataFrame, id_col: str, idf: DataFrame, tokens: Column | None = None,
                     keys: Sequence[str] = ()) -> DataFrame:
    """(keys, id, term, value): count * idf over known terms, unit length per document."""
    tokens = words("text") if tokens is None else tokens
    counts = term_counts(docs, id_col, tokens, keys)
    return l2_normalized_tfidf(counts, idf, id_col, keys).withColumnRenamed("weight", "value")


def fit(train: DataFrame, id_col: str, tokens: Column | None = None, keys: Sequence[str] = (),
        alpha: float = 1.0, tie: str = "label") -> TfidfNBModel:
    """Fit on (keys, id, label, text) rows: smoothed IDF, unit-length TF-IDF, NB with n_c/N priors."""
    tokens = words("text") if tokens is None else tokens
    keys = list(keys)
    # Fitting is eager, as with a Spark ML estimator: the term counts and the
    # model tables are computed once and stored, so later steps and scoring
    # plans start from them instead of repeating the tokenisation.
    labels = materialize(train.select(*keys, id_col, "label"), "labels")
    counts = materialize(term_counts(train, id_col, tokens, keys, carry=["label"]), "counts")
    idf = materialize(smooth_idf(counts, labels, keys), "idf")
    weights = l2_normalized_tfidf(counts, idf, id_col, keys, carry=["label"]).withColumnRenamed("weight", "value")
    log_prob, classes = nb.fit(weights, labels, idf, id_col, keys, alpha=alpha, prior="empirical", tie=tie)
    return TfidfNBModel(idf=idf, classes=materialize(classes, "classes"), log_prob=materialize(log_prob, "model"),
                        keys=tuple(keys))


def predict(model: TfidfNBModel, docs: DataFrame, id_col: str, tokens: Column | None = None) -> DataFrame:
    """(keys, id, prediction, score) for every row of ``docs``; none is dropped."""
    keys = list(model.keys)
    counts = term_counts(docs, id_col, words("text") if tokens is None else tokens, keys)
    weights = idf_weighted(counts, model.idf, id_col, keys).withColumnRenamed("weight", "value")
    return nb.predict(weights, docs, model.log_prob, model.classes, id_col, keys, unit=True)


def model_from_table(table: DataFrame, keys: Sequence[str] = (), tie: str = "label") -> TfidfNBModel:
    """Rebuild a model from its long table (label, term, log_prob, log_prior, idf)."""
    from pyspark.sql import Window

    keys = list(keys)
    idf = table.select(*keys, "term", "idf").distinct()
    order = Window.partitionBy(*keys).orderBy("label")
    classes = table.select(*keys, "label", "log_prior").distinct() \
        .withColumn("tie", F.row_number().over(order))
    return TfidfNBModel(idf=idf, classes=classes, log_prob=table.select(*keys, "label", "term", "log_prob"),
                        keys=tuple(keys))
