"""Readers that turn the raw tables into clean, one-row-per-key examples.

Each reader projects only the columns it needs, so the Parquet scan reads
just those columns, and removes copies with a keyed aggregation (partial
aggregation on the map side, one shuffle on the key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIXELS = 3072


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: the copy with the latest ``ingested_at``.

    Rows of one post_id with equal ``ingested_at`` are copies, so taking the
    maximum is deterministic.
    """
    return (
        posts.groupBy("post_id")
        .agg(F.max_by(F.struct("sentiment", "text", "posted_at"), "ingested_at").alias("r"))
        .select("post_id", F.col("r.sentiment").alias("label"), F.col("r.text").alias("text"),
                F.col("r.posted_at").alias("posted_at"))
    )


def post_examples(posts: DataFrame) -> DataFrame:
    """Labelled examples: latest copy of each post with non-null text and label.

    Columns: post_id, label (BIGINT), text, posted_at.
    """
    return latest_posts(posts).where(F.col("text").isNotNull() & F.col("label").isNotNull())


def clean_label(label):
    """Lower-cased label with surrounding white space (spaces, tabs, newlines) removed."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def mail_examples(emails: DataFrame) -> DataFrame:
    """One example per mail_id with a clean 'spam'/'ham' label.

    The document is subject, one space, body, with a null part taken as empty.
    Columns: mail_id, label, text.
    """
    label = clean_label(F.col("label"))
    doc = F.concat(F.coalesce("subject", F.lit("")), F.lit(" "), F.coalesce("body", F.lit("")))
    return (
        emails.select("mail_id", label.alias("label"), doc.alias("text"))
        .groupBy("mail_id")
        .agg(F.min("label").alias("label"), F.min("text").alias("text"))
        .where(F.col("label").isin("spam", "ham"))
    )


def distinct_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows without copies, each with an ``example_id`` (STRING).

    Several offence rows can share one incident_id, so the id is made of the
    incident and the row's own content.
    """
    cols = ["incident_id", "reported_at", "category", "descript", "day_of_week",
            "district", "resolution", "address", "lon", "lat"]
    content = F.sha2(F.to_json(F.struct(*cols)), 256)
    return incidents.select(*cols).dropDuplicates(cols) \
        .withColumn("example_id", F.concat_ws(":", F.col("incident_id").cast("string"), content))


def incident_examples(incidents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct incident rows with a category; document is the description.

    Columns: incident_id, example_id, label, text, and those named in ``carry``.
    """
    return distinct_incidents(incidents.where(F.col("category").isNotNull())) \
        .select("incident_id", "example_id", F.col("category").alias("label"), F.col("descript").alias("text"), *carry)


def valid_images(pixel_images: DataFrame) -> DataFrame:
    """Images with a label and exactly 3,072 pixel values."""
    return pixel_images.where(F.col("label").isNotNull() & (F.size("pixels") == PIXELS))


def full_images(pixel_images: DataFrame) -> DataFrame:
    """Images with exactly 3,072 pixel values (the label may be null)."""
    return pixel_images.where(F.size("pixels") == PIXELS)
