"""How likely incidents are to end in an arrest, from words, categories, time and place together."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.functions.text import words
from lexis.functions.time import utc_hour
from lexis.operators.features import smooth_idf, term_counts
from lexis.operators.sampling import hash_split
from lexis.operators.vectors import column_features, index_size, term_index, to_vectors
from lexis.plans import tfidf_nb
from lexis.session import materialize
from lexis.sources.tables import distinct_incidents, table

#: Latitude that stands for an unknown position.
NOWHERE = 90.0
#: Weight of the squared coefficients in the loss, and the most rounds that the fit may take.
PENALTY, ROUNDS = 1e-4, 2000


def scaled_position(ex: DataFrame) -> list[Column]:
    """lon and lat in standard deviations from the mean of the training rows; 0 where the position is unknown."""
    known = ex.where((F.col("split") == "train") & (F.col("lat") != NOWHERE))
    mean = known.agg(*(f(c).alias(f"{n}_{c}") for c in ("lon", "lat") for n, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    return [F.when(F.col("lat") != NOWHERE, (F.col(c) - F.lit(mean[f"mean_{c}"])) / F.lit(mean[f"sd_{c}"] or 1.0)).alias(f"{c}:scaled")
            for c in ("lon", "lat")]


def arrest_features(ex: DataFrame) -> DataFrame:
    """(example_id, term, value): TF-IDF of the description beside category, district, hour and position."""
    train = ex.where(F.col("split") == "train")
    idf = materialize(smooth_idf(term_counts(train, "example_id", words("text")), train), "idf")
    plain = ex.select("example_id", "category", "district", utc_hour("reported_at").cast("string").alias("hour"), *scaled_position(ex))
    return tfidf_nb.document_weights(ex, "example_id", idf).unionByName(
        column_features(plain, "example_id", [c for c in plain.columns if c != "example_id"]))


def arrest_probabilities(ex: DataFrame) -> DataFrame:
    """(incident_id, arrested, probability) of the test incidents in ``ex``, by logistic regression on its training rows.

    An incident counts as its likeliest row.  Without training rows the
    probability is null; where these all agree, it is 0 or 1.
    """
    train = ex.where(F.col("split") == "train")
    if train.isEmpty():
        scored = ex.withColumn("p", F.lit(None).cast("double"))
    else:
        features = materialize(arrest_features(ex), "features")
        index = materialize(term_index(features.join(train, "example_id", "left_semi")), "places")
        rows = ex.select("example_id", "incident_id", "split", "arrested", F.col("arrested").cast("double").alias("label"))
        vectors = materialize(to_vectors(features, rows, "example_id", index, max(1, index_size(index)),
                                         keep=("incident_id", "split", "arrested", "label")), "vectors")
        model = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-12, maxIter=ROUNDS).fit(vectors.where("split = 'train'"))
        if model.summary.totalIterations >= ROUNDS:
            raise RuntimeError(f"the fit still changes after {ROUNDS} rounds")
        scored = model.transform(vectors).withColumn("p", vector_to_array("probability")[1])
    return scored.where(F.col("split") == "test").groupBy("incident_id") \
        .agg(F.max("arrested").alias("arrested"), F.max("p").alias("probability"))


def incident_arrest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each held-out incident is to end in an arrest, and whether it did."""
    arrested = F.coalesce(F.col("resolution").startswith("ARREST"), F.lit(False)).alias("arrested")
    ex = distinct_incidents(table(spark, data_dir, "incidents")).select(
        "incident_id", "example_id", F.col("descript").alias("text"), "category", "district", "reported_at", "lon", "lat", arrested)
    return arrest_probabilities(materialize(hash_split(ex, "incident_id", 42, 0.8), "incidents"))
