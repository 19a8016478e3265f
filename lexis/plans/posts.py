"""Jobs over the labelled posts table.

Every job takes (spark, data_dir), reads ``<data_dir>/posts.parquet`` and
returns a DataFrame; nothing is collected.  The examples are the latest copy
of each post with a non-null text and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.functions import text as tx
from lexis.operators import metrics
from lexis.operators.features import smooth_idf, l2_normalized_tfidf, term_counts
from lexis.operators.sampling import hash_split, holdout
from lexis.plans import count_nb, tfidf_nb
from lexis.session import materialize
from lexis.sources.tables import latest_posts, post_examples, table

POST_COLUMNS = ["post_id", "sentiment", "text", "posted_at", "ingested_at"]
HOLDOUT_SEED = 42


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, label, text, posted_at): one labelled example per post."""
    return post_examples(table(spark, data_dir, "posts").select(*POST_COLUMNS))


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples with ``is_test``: the fifth (rounded up) with the largest seeded hash."""
    # The examples are stored once; the hold-out's histogram passes then read
    # only their post_id column.
    return holdout(materialize(examples(spark, data_dir), "examples"), "post_id", HOLDOUT_SEED, 0.2)


# ---------------------------------------------------------------- tokens

def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words (letters, numbers, underscore; two or more) per post."""
    latest = latest_posts(table(spark, data_dir, "posts").select(*POST_COLUMNS))
    return latest.select("post_id", tx.words("text").alias("words"))


def tokenize_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased text split at every character outside [a-z0-9_]."""
    latest = latest_posts(table(spark, data_dir, "posts").select(*POST_COLUMNS))
    return latest.select("post_id", tx.nonword_tokens("text").alias("tokens"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased text split at ASCII white space, punctuation kept."""
    latest = latest_posts(table(spark, data_dir, "posts").select(*POST_COLUMNS))
    return latest.select("post_id", tx.whitespace_tokens("text").alias("tokens"))


def remove_custom_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-word tokens without the custom stop words (link debris and articles)."""
    latest = latest_posts(table(spark, data_dir, "posts").select(*POST_COLUMNS))
    return latest.select("post_id", tx.custom_stopword_tokens("text").alias("tokens"))


def remove_english_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens without Spark ML's standard English stop words."""
    latest = latest_posts(table(spark, data_dir, "posts").select(*POST_COLUMNS))
    return latest.select("post_id", tx.english_stopword_filtered(tx.whitespace_tokens("text")).alias("tokens"))


# ---------------------------------------------------------------- splits and labels

def hash_split_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test assignment by md5 of '10:<post_id>'."""
    return hash_split(examples(spark, data_dir), "post_id", 10, 0.8).select("post_id", "split")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(0.2 n) posts held out: the largest (hash, post_id) for seed 42."""
    return split_examples(spark, data_dir).select("post_id", "is_test")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct non-null sentiment values of all posts rows."""
    posts = table(spark, data_dir, "posts").select("sentiment")
    return posts.where(F.col("sentiment").isNotNull()).select(F.col("sentiment").alias("label")) \
        .distinct().orderBy("label")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label indexes 0..k-1 by falling frequency, ties by the label's text."""
    from pyspark.sql import Window

    counts = examples(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("examples"))
    order = Window.orderBy(F.col("examples").desc(), F.col("label").cast("string"))
    return counts.select("label", (F.row_number().over(order) - 1).cast("double").alias("label_index"), "examples")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, quartiles and maximum of text length (code points) per label."""
    ex = examples(spark, data_dir).withColumn("len", tx.code_point_length("text").cast("bigint"))
    return metrics.distribution(ex, "len")


# ---------------------------------------------------------------- TF-IDF and Naive Bayes

def term_counts_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, term, count) of every word in every example."""
    return term_counts(examples(spark, data_dir), "post_id", tx.words("text"))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF of every example's words, unit length per post."""
    ex = examples(spark, data_dir)
    counts = term_counts(ex, "post_id", tx.words("text"))
    idf = materialize(smooth_idf(counts, ex), "idf")
    return l2_normalized_tfidf(counts, idf, "post_id")


def flagship_model(spark: SparkSession, data_dir: str):
    """(split examples, fitted model) of the TF-IDF Naive Bayes job."""
    ex = split_examples(spark, data_dir)
    train = ex.where(~F.col("is_test"))
    return ex, tfidf_nb.fit(train, "post_id")


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model as (label, term, log_prob, log_prior, idf)."""
    _, model = flagship_model(spark, data_dir)
    return model.table()


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, label, prediction, score) for every held-out example."""
    ex, model = flagship_model(spark, data_dir)
    test = ex.where(F.col("is_test"))
    pred = tfidf_nb.predict(model, test, "post_id")
    return test.select("post_id", "label").join(pred, "post_id").select("post_id", "label", "prediction", "score")


def tfidf_nb_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per-class precision, recall, F1 and support on the held-out fifth."""
    return metrics.classification_report(naive_bayes_predict(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, prediction, rows) of the flagship model on held-out posts."""
    return metrics.confusion(naive_bayes_predict(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct held-out predictions of the flagship model."""
    return metrics.accuracy(naive_bayes_predict(spark, data_dir))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the flagship model's held-out predictions."""
    return metrics.weighted_f1(naive_bayes_predict(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the flagship model's hard predictions, 4 against 0."""
    return metrics.roc_auc_hard(naive_bayes_predict(spark, data_dir), 4, 0)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten held-out predictions with the smallest post_id (a top-k report)."""
    pred = naive_bayes_predict(spark, data_dir)
    return pred.orderBy("post_id").limit(10).select("post_id", "label", "prediction")


# ---------------------------------------------------------------- count features

def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, bucket, count) of filtered tokens in 10,000 hash buckets."""
    from lexis.operators.features import hashed_counts

    ex = examples(spark, data_dir)
    counts = hashed_counts(ex, "post_id", tx.custom_stopword_tokens("text"), count_nb.NUM_BUCKETS)
    return counts.select("post_id", F.col("term").alias("bucket"), "count")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, doc_freq, idf) over all examples; idf is 0 below four documents."""
    from lexis.operators.features import hashed_counts, min_df_idf

    ex = examples(spark, data_dir)
    counts = hashed_counts(ex, "post_id", tx.custom_stopword_tokens("text"), count_nb.NUM_BUCKETS)
    idf = min_df_idf(counts, ex, count_nb.HASHED_MIN_DF)
    return idf.select(F.col("term").alias("bucket"), "doc_freq", "idf")


def pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in at least five posts, ranked by total count, at most 90,000."""
    from lexis.operators.features import pruned_vocabulary as prune

    ex = examples(spark, data_dir)
    tokens = tx.drop_tokens(tx.nonword_tokens("text"), tx.LINK_STOPWORDS)
    return prune(term_counts(ex, "post_id", tokens), 5, 90000)


def hashed_tfidf_nb_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of hashed TF-IDF Naive Bayes on an 80/20 seeded split (seed 10)."""
    return count_nb.hashed_tfidf_nb_eval(examples(spark, data_dir), "post_id")


def bow_nb_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of Naive Bayes over a pruned vocabulary on an 80/20 split (seed 100)."""
    return count_nb.bow_nb_eval(examples(spark, data_dir), "post_id")


def naive_bayes_ml_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, term, log_prob, log_prior) of Naive Bayes on pruned counts, smoothed priors."""
    tokens = tx.drop_tokens(tx.nonword_tokens("text"), tx.LINK_STOPWORDS)
    _, _, model, classes = count_nb.vocabulary_counts_fit(examples(spark, data_dir), "post_id", 100, 0.8,
                                                          tokens, 5, 90000)
    return model.join(classes.select("label", "log_prior"), "label").select("label", "term", "log_prob", "log_prior")


def bow_nb_auc_eval(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """ROC area of hard predictions of count Naive Bayes on a 70/30 split of 0/4 posts.

    The positive class is the less frequent training label.  With ``show``
    the job also prints ten test (label, prediction) pairs, untruncated.
    """
    ex = examples(spark, data_dir).where(F.col("label").isin(0, 4))
    slim, pred, classes = count_nb.bow_nb_predictions(ex, "post_id", 42, 0.7, tx.nonword_tokens("text"),
                                                       2, 262144)
    scored = slim.where(F.col("split") == "test").select("post_id", "label").join(pred, "post_id")
    if show:
        scored.orderBy("post_id").select("label", "prediction").show(10, truncate=False)
    # Positive: the less frequent training label (ties: the one ranked last).
    positive = classes.orderBy(F.col("tie").desc()).limit(1).select(F.col("label").alias("pos"))
    rows = scored.crossJoin(positive)
    hit = F.col("prediction") == F.col("label")
    is_pos = F.col("label") == F.col("pos")
    recalls = rows.groupBy(is_pos.alias("p")).agg(F.avg(F.when(hit, 1.0).otherwise(0.0)).alias("recall"))
    auc = recalls.agg(F.when(F.count(F.lit(1)) == 2, F.avg("recall")).alias("roc_auc"))
    sizes = slim.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"))
    return auc.crossJoin(sizes)


# ---------------------------------------------------------------- model store and incremental counts

def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the flagship model as a new version, reload the newest in a fresh session, score.

    The returned predictions equal those of the in-memory model.
    """
    from lexis.session import new_run_dir
    from lexis.sources import model_store

    _, model = flagship_model(spark, data_dir)
    root = new_run_dir(spark, "model-store")
    classes = [r.label for r in model.classes.select("label").orderBy("label").collect()]
    model_store.save(spark, root, "tfidf_naive_bayes", {"model": model.table()}, classes=classes)
    fresh = spark.newSession()
    stored = model_store.load(fresh, root)
    reloaded = tfidf_nb.model_from_table(stored.tables["model"])
    test = split_examples(fresh, data_dir).where(F.col("is_test"))
    pred = tfidf_nb.predict(reloaded, test, "post_id")
    return test.select("post_id", "label").join(pred, "post_id").select("post_id", "label", "prediction", "score")


def nb_partial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes count state after applying one batch per UTC day of posting.

    Each day's (label, word) counts and per-label document counts are one
    batch; the merge is a sum, so folding the daily batches in date order is
    a second aggregation over the per-day partial states.
    """
    from lexis.plans.streams import nb_state_table

    ex = examples(spark, data_dir).withColumn("day", F.to_date("posted_at"))
    daily_terms = ex.select("day", "label", F.explode(tx.words("text")).alias("term")) \
        .groupBy("day", "label", "term").agg(F.count(F.lit(1)).alias("term_count"))
    daily_docs = ex.groupBy("day", "label").agg(F.count(F.lit(1)).alias("docs"))
    terms = daily_terms.groupBy("label", "term").agg(F.sum("term_count").alias("term_count"))
    docs = daily_docs.groupBy("label").agg(F.sum("docs").alias("docs"))
    return nb_state_table(terms, docs)
