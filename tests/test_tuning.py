"""The tuned text model against models fitted fold by fold."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lexis.functions.hashing import split_hash
from lexis.operators import metrics
from lexis.plans import posts, tuning


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return posts.examples(spark, small_dir).select("post_id", "label", "text").cache()


def test_a_saved_model_takes_raw_text_and_equals_the_hashed_job(spark, examples, small_dir, tmp_path):
    is_train = split_hash(10, "post_id") < 0.8 * 2 ** 32
    tuning.fit_text_model(examples.where(is_train), 10_000, 1.0).write().save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    found = metrics.weighted_f1(model.transform(examples.where(~is_train).withColumnRenamed("label", "own")), label="own").first()[0]
    assert abs(found - posts.hashed_tfidf_nb_eval(spark, small_dir).first().weighted_f1) < 1e-9
    odd = spark.createDataFrame([(None,), ("",), ("the a an",)], "text string")
    assert {r.prediction for r in model.transform(odd).collect()} <= {"0", "2", "4"}


def test_cross_validation_equals_a_fit_without_each_fold(examples):
    train = examples.select(F.col("post_id").alias("id"), "label", F.pmod(split_hash(10, "post_id"), F.lit(3)).alias("fold"), "text")
    found = {(r.buckets, r.smoothing): r.mean_f1 for r in tuning.cross_validate(train, (100, 1_000), (0.1, 10.0)).collect()}
    assert len(found) == 4
    for setting in ((100, 10.0), (1_000, 0.1)):
        f1 = []
        for fold in range(3):
            model = tuning.fit_text_model(train.where(F.col("fold") != fold), *setting)
            f1.append(metrics.weighted_f1(model.transform(train.where(F.col("fold") == fold).withColumnRenamed("label", "own")), label="own").first()[0])
        assert abs(found[setting] - sum(f1) / 3) < 1e-9
