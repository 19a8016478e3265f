"""Spam detection jobs over the labelled e-mails table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.operators import metrics, naive_bayes
from lexis.operators.sampling import holdout
from lexis.plans import count_nb, tfidf_nb
from lexis.session import materialize
from lexis.sources.tables import mail_examples, table


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mail_id, label 'spam'/'ham', text = subject + ' ' + body)."""
    emails = table(spark, data_dir, "emails").select("mail_id", "subject", "body", "label")
    return mail_examples(emails)


def spam_hashed_nb_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of hashed TF-IDF Naive Bayes for spam on an 80/20 split (seed 10)."""
    return count_nb.hashed_tfidf_nb_eval(examples(spark, data_dir), "mail_id")


def spam_model(spark: SparkSession, data_dir: str, holdout_fraction: float | None = 0.2):
    """(examples with is_test, TF-IDF NB model fitted on the training part)."""
    ex = examples(spark, data_dir)
    if holdout_fraction is None:
        ex = materialize(ex.withColumn("is_test", F.lit(False)), "mail")
    else:
        ex = holdout(materialize(ex, "mail"), "mail_id", 42, holdout_fraction)
    return ex, tfidf_nb.fit(ex.where(~F.col("is_test")), "mail_id")


def spam_tfidf_nb_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam/ham precision, recall and F1 of TF-IDF Naive Bayes on a held-out fifth."""
    ex, model = spam_model(spark, data_dir)
    test = ex.where(F.col("is_test"))
    pred = tfidf_nb.predict(model, test, "mail_id")
    return metrics.classification_report(test.select("mail_id", "label").join(pred, "mail_id"))


def spam_probabilities(model: tfidf_nb.TfidfNBModel, mails: DataFrame) -> DataFrame:
    """(mail_id, p): probability of spam, to 9 decimals; 1 or 0 where the model knows one label only."""
    scores = naive_bayes.class_scores(tfidf_nb.document_weights(mails, "mail_id", model.idf), mails, model.log_prob, model.classes, "mail_id")
    both = scores.groupBy("mail_id").agg(*(F.max(F.when(F.col("label") == c, F.col("score"))).alias(c) for c in ("spam", "ham")))
    p = F.when(F.col("ham").isNull(), 1.0).when(F.col("spam").isNull(), 0.0).otherwise(1 / (1 + F.exp(F.col("ham") - F.col("spam"))))
    return both.select("mail_id", F.round(p, 9).alias("p"))


def spam_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam caught and ham lost at each cut-off of the spam probability, on held-out mails."""
    ex, model = spam_model(spark, data_dir)
    test = ex.where(F.col("is_test"))
    scored = spam_probabilities(model, test).join(test.select("mail_id", (F.col("label") == "spam").alias("positive")), "mail_id")
    curve = metrics.cutoff_curve(materialize(scored, "probabilities"))
    return curve.select("cutoff_percent", F.col("positives").alias("spam_flagged"), F.col("negatives").alias("ham_flagged"),
                        "precision", "recall", "false_alarm_rate", "roc_area")
