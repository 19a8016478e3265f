"""Choose a hashed Naive Bayes text model by cross-validation and keep it as one reusable unit.

Cross-validation fits no model anew.  Document counts and word counts are added
up once for each fold; what a model without a fold would have learned is the
sum over the other folds, and one pass over the posts scores each with the
model that has not seen its fold, for all settings together.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.functions import text as tx
from lexis.functions.hashing import split_hash
from lexis.operators import metrics
from lexis.operators.sampling import hash_split
from lexis.operators.vectors import sparse_entries
from lexis.plans import posts
from lexis.session import materialize, new_run_dir

#: Settings to choose from, folds, hash seed and share of the training part.
BUCKETS, SMOOTHINGS, FOLDS, SEED, TRAIN_SHARE = (1_000, 10_000), (0.1, 1.0, 10.0), 5, 10, 0.8
#: Buckets in fewer documents have no weight.
LEAST_DOCS = 4


def token_stages() -> list:
    """Stages from ``text`` to ``tokens``: lower-cased non-word split without the custom stop words."""
    return [SQLTransformer(statement="SELECT *, coalesce(text, '') AS raw_text FROM __THIS__"),
            RegexTokenizer(inputCol="raw_text", outputCol="raw_tokens", pattern=tx.NONWORD_SPLIT),
            StopWordsRemover(inputCol="raw_tokens", outputCol="tokens", stopWords=list(tx.CUSTOM_STOPWORDS), caseSensitive=True)]


def fit_text_model(train: DataFrame, buckets: int, smoothing: float) -> PipelineModel:
    """A model that takes any table with ``text`` and adds ``prediction``, the original label as a string.

    ``train`` has text and label.  The model saves and loads as one unit.
    """
    labels = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    features = Pipeline(stages=[*token_stages(), HashingTF(inputCol="tokens", outputCol="counts", numFeatures=buckets),
                                IDF(inputCol="counts", outputCol="features", minDocFreq=LEAST_DOCS)]).fit(train)
    classes = NaiveBayes(labelCol="label_index", smoothing=smoothing, predictionCol="index").fit(features.transform(labels.transform(train)))
    return PipelineModel([*features.stages, classes, IndexToString(inputCol="index", outputCol="prediction", labels=labels.labels)])


def hashed_terms(docs: DataFrame, buckets: tuple[int, ...]) -> DataFrame:
    """(columns of docs but text, buckets, bucket, count), hashed by Spark ML for every number of buckets."""
    tokens, rest = Pipeline(stages=token_stages()).fit(docs).transform(docs), [c for c in docs.columns if c != "text"]
    path = new_run_dir(docs.sparkSession, "hashed")
    for b in buckets:
        hashed = HashingTF(inputCol="tokens", outputCol="v", numFeatures=b).transform(tokens).select(*rest, F.lit(b).alias("buckets"), "v")
        hashed.write.mode("append").parquet(path)
    return sparse_entries(path, hashed, "v").withColumnsRenamed({"place": "bucket", "value": "count"})


def cross_validate(train: DataFrame, buckets: tuple[int, ...] = BUCKETS, smoothings: tuple[float, ...] = SMOOTHINGS) -> DataFrame:
    """(buckets, smoothing, mean_f1): the plain mean of the folds' weighted F1, without empty folds.

    ``train`` has id, label, fold and text.
    """
    docs = materialize(train.select("id", "label", "fold"), "folds")
    terms = hashed_terms(train, buckets)
    folds = docs.select("fold").distinct().withColumnRenamed("fold", "held")
    # From here to the scores, tables hold a row for each fold, label and bucket at most.
    sums = materialize(terms.groupBy("buckets", "fold", "label", "bucket").agg(F.count("*").alias("df"), F.sum("count").alias("s")), "fold-sums")
    sizes = materialize(docs.groupBy("fold", "label").agg(F.count("*").alias("n_c")), "fold-sizes")
    others = F.col("fold") != F.col("held")
    per_fold = Window.partitionBy("held")
    classes = sizes.join(F.broadcast(folds), others).groupBy("held", "label").agg(F.sum("n_c").alias("n_c")) \
        .withColumn("n", F.sum("n_c").over(per_fold)).withColumn("k", F.count("*").over(per_fold)) \
        .withColumn("place", F.row_number().over(per_fold.orderBy(F.desc("n_c"), F.col("label").cast("string"))))
    classes = materialize(classes, "classes")
    learned = sums.join(F.broadcast(folds), others).groupBy("buckets", "held", "label", "bucket").agg(F.sum("df").alias("df"), F.sum("s").alias("s"))
    known = learned.groupBy("buckets", "held", "bucket").agg(F.sum("df").alias("df")).where(F.col("df") >= LEAST_DOCS) \
        .join(F.broadcast(classes), "held").withColumn("idf", F.log((F.col("n") + 1) / (F.col("df") + 1)))
    cells = known.join(learned.drop("df"), ["buckets", "held", "label", "bucket"], "left").withColumn("s", F.coalesce(F.col("s") * F.col("idf"), F.lit(0.0)))
    total = F.sum("s").over(Window.partitionBy("buckets", "held", "label"))
    steps = F.array(*(F.lit(float(s)) for s in smoothings))
    model = cells.withColumn("total", total).select(
        "buckets", F.col("held").alias("fold"), F.col("label").alias("cls"), "bucket",
        F.transform(steps, lambda a: F.col("idf") * F.log((F.col("s") + a) / (F.col("total") + a * F.col("buckets")))).alias("w"))
    model = materialize(model, "fold-models")

    def added(i: int):
        return F.sum(F.col("count") * F.col("w")[i])

    dots = terms.join(model, ["buckets", "fold", "bucket"]).groupBy("id", "buckets", "cls").agg(F.array(*(added(i) for i in range(len(smoothings)))).alias("dots"))
    priors = classes.select(F.col("held").alias("fold"), F.col("label").alias("cls"), "place", F.explode(F.array(*map(F.lit, buckets))).alias("buckets"),
                            F.transform(steps, lambda a: F.log((F.col("n_c") + a) / (F.col("n") + a * F.col("k")))).alias("priors"))
    scored = docs.join(F.broadcast(priors), "fold").join(dots, ["id", "buckets", "cls"], "left") \
        .select("id", "fold", "label", "buckets", "cls", "place", F.posexplode("priors").alias("i", "prior"), "dots") \
        .withColumn("score", F.col("prior") + F.coalesce(F.col("dots")[F.col("i")], F.lit(0.0)))
    best = F.max_by("cls", F.struct(F.round("score", 9), -F.col("place"))).alias("prediction")
    found = scored.groupBy("id", "fold", "label", "buckets", "i").agg(best)
    f1 = metrics.weighted_f1(found, keys=["buckets", "i", "fold"])
    return f1.groupBy("buckets", F.element_at(steps, F.col("i") + 1).alias("smoothing")).agg(F.avg("weighted_f1").alias("mean_f1"))


def hashed_nb_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean F1 of every setting, the chosen one, and its F1 on the test posts by the saved and reloaded model."""
    split = materialize(hash_split(posts.examples(spark, data_dir).select("post_id", "label", "text"), "post_id", SEED, TRAIN_SHARE), "split")
    train = split.where("split = 'train'").select(F.col("post_id").alias("id"), "label", F.pmod(split_hash(SEED, "post_id"), F.lit(FOLDS)).alias("fold"), "text")
    means = {(r.buckets, r.smoothing): r.mean_f1 for r in cross_validate(train).collect()}  # one row for each setting
    settings = list(product(BUCKETS, SMOOTHINGS))
    chosen = min(means, key=lambda s: (-round(means[s], 9), s)) if means else None
    test_f1 = None
    if chosen:
        path = f"{new_run_dir(spark, 'text-model')}/model"
        fit_text_model(train, *chosen).write().save(path)
        test = split.where("split = 'test'").select(F.col("label").alias("own"), "text")
        test_f1 = metrics.weighted_f1(PipelineModel.load(path).transform(test), label="own").first()[0]
    rows = [(*s, means.get(s), s == chosen, test_f1 if s == chosen else None) for s in settings]
    return spark.createDataFrame(rows, "buckets int, smoothing double, mean_f1 double, chosen boolean, test_f1 double")
