"""Incident category jobs: predict an offence category from its description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.functions.text import words
from lexis.functions.time import utc_hour
from lexis.operators import metrics, naive_bayes
from lexis.operators.features import smooth_idf, term_counts
from lexis.operators.sampling import hash_split
from lexis.plans import tfidf_nb
from lexis.session import materialize
from lexis.sources.tables import incident_examples, table


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categorised incident rows: (incident_id, example_id, label, text)."""
    return incident_examples(table(spark, data_dir, "incidents"))


def category_model(spark: SparkSession, data_dir: str, train_share: float | None = 0.8):
    """(examples with split, TF-IDF NB model on training rows).

    All rows of one incident fall on the same side: the split hashes incident_id.
    """
    ex = examples(spark, data_dir)
    if train_share is None:
        ex = ex.withColumn("split", F.lit("train"))
    else:
        ex = hash_split(ex, "incident_id", 42, train_share)
    ex = materialize(ex, "incidents")
    return ex, tfidf_nb.fit(ex.where(F.col("split") == "train"), "example_id")


def incident_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category quality of TF-IDF Naive Bayes on held-out incidents."""
    ex, model = category_model(spark, data_dir)
    test = ex.where(F.col("split") == "test")
    pred = tfidf_nb.predict(model, test, "example_id")
    return metrics.classification_report(test.select("example_id", "label").join(pred, "example_id"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories, exactly as written, coded 0..k-1 in code-point order."""
    cats = table(spark, data_dir, "incidents").select("category").where(F.col("category").isNotNull()).distinct()
    # One row per distinct category: a bounded set, so a global ordering is cheap.
    order = Window.orderBy("category")
    return cats.select("category", (F.row_number().over(order) - 1).cast("int").alias("code"))


def time_features(ex: DataFrame) -> DataFrame:
    """(example_id, term, value): weight 1 for the UTC hour and for the weekday as written.

    The colon keeps these terms apart from words, which never hold one.
    """
    terms = F.array(F.concat(F.lit("hour:"), utc_hour("reported_at").cast("string")), F.concat(F.lit("day:"), "day_of_week"))
    return ex.select("example_id", F.explode(F.array_compact(terms)).alias("term"), F.lit(1.0).alias("value"))


def hour_category_report(ex: DataFrame) -> DataFrame:
    """Report on the test rows of ``ex``, from words, hour and weekday (``split`` tells the rows apart)."""
    train, test = (ex.where(F.col("split") == s) for s in ("train", "test"))
    idf = materialize(smooth_idf(term_counts(train, "example_id", words("text")), train), "idf")
    features = materialize(tfidf_nb.document_weights(ex, "example_id", idf).unionByName(time_features(ex)), "features")
    known = idf.select("term").union(time_features(train).select("term").distinct())
    model, classes = naive_bayes.fit(features, train, known, "example_id")
    pred = naive_bayes.predict(features, test, materialize(model, "model"), materialize(classes, "classes"), "example_id")
    return metrics.classification_report(test.select("example_id", "label").join(pred, "example_id"))


def incident_hour_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category quality on held-out incidents when hour and weekday join the description."""
    ex = incident_examples(table(spark, data_dir, "incidents"), ("reported_at", "day_of_week"))
    return hour_category_report(materialize(hash_split(ex, "incident_id", 42, 0.8), "incidents"))
