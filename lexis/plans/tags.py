"""Sentiment of hashtags over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.functions.text import hashtags
from lexis.functions.time import utc_week_start
from lexis.plans import posts


def tag_weeks(examples: DataFrame) -> DataFrame:
    """(week_start, tag, posts, positive_share, share_change) of posts labelled 0 or 4.

    A post counts once for each of its tags.  ``share_change`` compares with
    the tag's latest earlier week that has posts.  The window sees one row for
    each week of a tag, so a very common tag is as cheap as any other.
    """
    used = examples.where(F.col("label").isin(0, 4)) \
        .select(utc_week_start("posted_at").alias("week_start"), "label", F.explode(F.array_distinct(hashtags("text"))).alias("tag"))
    weeks = used.groupBy("week_start", "tag").agg(
        F.count(F.lit(1)).alias("posts"), F.avg((F.col("label") == 4).cast("double")).alias("positive_share"))
    before = F.lag("positive_share").over(Window.partitionBy("tag").orderBy("week_start"))
    return weeks.withColumn("share_change", F.col("positive_share") - before)


def weekly_tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How positive the posts on each hashtag are, week by week."""
    return tag_weeks(posts.examples(spark, data_dir))
