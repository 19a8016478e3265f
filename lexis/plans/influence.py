"""Influence of the accounts that posts mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.session import materialize, new_run_dir
from lexis.sources import store
from lexis.sources.tables import table

#: A name after an @ that does not itself end a word, as in an e-mail address.
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
#: Share of its influence that a writer passes on to the accounts it mentions.
PASSED = 0.85
#: Largest relative error of an account's influence.
PRECISION = 1e-6


def influence(accounts: DataFrame, mentions: DataFrame) -> DataFrame:
    """(account, influence) by PageRank; all influence sums to 1.

    ``mentions`` has (writer, account, posts), without mentions of oneself.  All
    that writers without mentions hold, and the share that nobody passes on, is
    spread evenly.  So influence is in proportion to 1 for every account, plus what
    this 1 passes on along one mention, two, and so on.  Each step is one
    stored table; they end once all later ones together cannot matter.
    """
    spark, steps = accounts.sparkSession, new_run_dir(accounts.sparkSession, "influence")
    totals = mentions.groupBy("writer").agg(F.sum("posts").alias("all_posts"))
    links = materialize(mentions.join(totals, "writer").select("writer", "account", (F.lit(PASSED) * F.col("posts") / F.col("all_posts")).alias("share")), "links")
    store.write_batch(accounts.select("account", F.lit(1.0).alias("gain")), steps, 0)
    step, left = 0, 1.0
    while left * PASSED / (1 - PASSED) > PRECISION:
        last = spark.read.schema("account string, gain double").parquet(f"{steps}/batch_id={step}").toDF("writer", "held")
        step += 1
        store.write_batch(links.join(last, "writer").groupBy("account").agg(F.sum(F.col("share") * F.col("held")).alias("gain")), steps, step)
        left = spark.read.parquet(f"{steps}/batch_id={step}").agg(F.sum("gain")).first()[0] or 0.0
    sums = materialize(spark.read.parquet(steps).groupBy("account").agg(F.sum("gain").alias("gain")), "gains")
    return sums.select("account", (F.col("gain") / F.lit(sums.agg(F.sum("gain")).first()[0])).alias("influence"))


def mentioned_accounts(posts: DataFrame) -> DataFrame:
    """(account, influence, posts, positive_share) of each account that a post mentions.

    A post counts with its latest copy, and once for each account.  The share is
    that of label 4 among the labels 0 and 4, and null without these.
    """
    latest = posts.groupBy("post_id").agg(F.max_by(F.struct("sentiment", "text", "handle"), "ingested_at").alias("p"))
    names = F.array_distinct(F.transform(F.regexp_extract_all("p.text", F.lit(MENTION), 1), F.lower))
    rows = materialize(latest.select(F.lower("p.handle").alias("writer"), F.col("p.sentiment").alias("label"), names.alias("names")), "mentions")
    mentions = rows.select("writer", "label", F.explode("names").alias("account"))
    accounts = mentions.select("account").union(rows.select("writer").where("writer is not null")).distinct()
    ranked = influence(accounts, mentions.where("writer <> account").groupBy("writer", "account").agg(F.count("*").alias("posts")))
    positive = F.avg(F.when(F.col("label").isin(0, 4), (F.col("label") == 4).cast("double")))
    return ranked.join(mentions.groupBy("account").agg(F.count("*").alias("posts"), positive.alias("positive_share")), "account")


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom influential writers mention, and how positive these posts are."""
    return mentioned_accounts(table(spark, data_dir, "posts"))
