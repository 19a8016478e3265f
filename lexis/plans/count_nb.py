"""Naive Bayes on raw or IDF-weighted token counts, with smoothed priors.

These are the count-feature variants: hashed token counts weighted by IDF,
or counts over a pruned vocabulary.  Labels are ranked by falling training
frequency (ties by the label's text) and score ties go to the better-ranked
label.  Every function takes optional scope ``keys`` so that one call
evaluates many independent groups (for example one per arrival second).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexis.functions import text as tx
from lexis.operators import metrics
from lexis.operators import naive_bayes as nb
from lexis.operators.features import (hashed_counts, idf_weighted, min_df_idf, pruned_vocabulary,
                                      term_counts)
from lexis.operators.sampling import hash_split
from lexis.session import materialize

NUM_BUCKETS = 10000
HASHED_MIN_DF = 4


def split_rows(examples: DataFrame, id_col: str, seed: int, train_share: float, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, id, label, text, split) with the seeded hash split."""
    return hash_split(materialize(examples.select(*keys, id_col, "label", "text"), "examples"), id_col, seed,
                      train_share)


def _eval_rows(pred: DataFrame, slim: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """(keys, weighted_f1, train_rows, test_rows); weighted_f1 is null without test rows."""
    scope = keys or ["_scope"]
    if not keys:
        slim = slim.withColumn("_scope", F.lit(0))
        pred = pred.withColumn("_scope", F.lit(0))
    test = slim.where(F.col("split") == "test")
    scored = test.select(*scope, id_col, "label").join(pred, scope + [id_col])
    f1 = metrics.weighted_f1(scored, keys=scope)
    sizes = slim.groupBy(*scope).agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"))
    return sizes.join(f1, scope, "left").select(*keys, "weighted_f1", "train_rows", "test_rows")


def hashed_tfidf_fit_predict(examples: DataFrame, id_col: str, seed: int = 10, train_share: float = 0.8,
                             tokens: Column | None = None, keys: Sequence[str] = (),
                             num_buckets: int = NUM_BUCKETS, min_doc_freq: int = HASHED_MIN_DF):
    """Split, hash tokens, weight by IDF (zero below min_doc_freq), fit NB; predict the test part.

    Returns (slim split table, predictions (keys, id, prediction, score)).
    """
    keys = list(keys)
    tokens = tx.custom_stopword_tokens("text") if tokens is None else tokens
    rows = split_rows(examples, id_col, seed, train_share, keys)
    slim = materialize(rows.select(*keys, id_col, "label", "split"), "split")
    counts = hashed_counts(rows, id_col, tokens, num_buckets, keys, carry=["split", "label"])
    train = slim.where(F.col("split") == "train")
    test = slim.where(F.col("split") == "test")
    idf = materialize(min_df_idf(counts.where(F.col("split") == "train"), train, min_doc_freq, keys), "idf")
    weights = idf_weighted(counts, idf, id_col, keys, carry=["split", "label"]).withColumnRenamed("weight", "value")
    model, classes = nb.fit(weights.where(F.col("split") == "train"), train, idf, id_col, keys,
                            alpha=1.0, prior="smoothed", tie="frequency", num_features=num_buckets)
    model, classes = materialize(model, "model"), materialize(classes, "classes")
    pred = nb.predict(weights.where(F.col("split") == "test").drop("label"), test, model, classes, id_col, keys)
    return slim, pred


def hashed_tfidf_nb_eval(examples: DataFrame, id_col: str, keys: Sequence[str] = (), **kw) -> DataFrame:
    """(keys, weighted_f1, train_rows, test_rows) of hashed TF-IDF Naive Bayes."""
    slim, pred = hashed_tfidf_fit_predict(examples, id_col, keys=keys, **kw)
    return _eval_rows(pred, slim, id_col, list(keys))


def vocabulary_counts_fit(examples: DataFrame, id_col: str, seed: int, train_share: float, tokens: Column,
                          min_doc_freq: int, max_size: int, keys: Sequence[str] = ()):
    """Split, choose a pruned vocabulary on training rows, fit NB on its counts.

    Returns (slim split table, counts over the vocabulary, model, classes).
    """
    keys = list(keys)
    rows = split_rows(examples, id_col, seed, train_share, keys)
    slim = materialize(rows.select(*keys, id_col, "label", "split"), "split")
    counts = materialize(term_counts(rows, id_col, tokens, keys, carry=["split", "label"]), "counts")
    train = slim.where(F.col("split") == "train")
    vocab = materialize(pruned_vocabulary(counts.where(F.col("split") == "train"), min_doc_freq, max_size, keys)
                        .select(*keys, F.col("token").alias("term")), "vocab")
    feats = counts.join(vocab, keys + ["term"]).withColumn("value", F.col("count").cast("double"))
    model, classes = nb.fit(feats.where(F.col("split") == "train"), train, vocab, id_col, keys,
                            alpha=1.0, prior="smoothed", tie="frequency")
    return slim, feats.drop("label"), materialize(model, "model"), materialize(classes, "classes")


def bow_nb_predictions(examples: DataFrame, id_col: str, seed: int, train_share: float, tokens: Column,
                       min_doc_freq: int, max_size: int, keys: Sequence[str] = ()):
    """Test predictions of count Naive Bayes: (slim, predictions joined with labels)."""
    keys = list(keys)
    slim, feats, model, classes = vocabulary_counts_fit(examples, id_col, seed, train_share, tokens,
                                                        min_doc_freq, max_size, keys)
    test = slim.where(F.col("split") == "test")
    pred = nb.predict(feats.where(F.col("split") == "test"), test, model, classes, id_col, keys)
    return slim, pred, classes


def bow_nb_eval(examples: DataFrame, id_col: str, seed: int = 100, train_share: float = 0.8,
                tokens: Column | None = None, min_doc_freq: int = 5, max_size: int = 90000,
                keys: Sequence[str] = ()) -> DataFrame:
    """(keys, weighted_f1, train_rows, test_rows) of Naive Bayes over a pruned vocabulary."""
    tokens = tx.drop_tokens(tx.nonword_tokens("text"), tx.LINK_STOPWORDS) if tokens is None else tokens
    slim, pred, _ = bow_nb_predictions(examples, id_col, seed, train_share, tokens, min_doc_freq, max_size, keys)
    return _eval_rows(pred, slim, id_col, list(keys))
