import math

from pyspark.sql import functions as F

from conftest import close_rows, duck
from lexis.operators import metrics
from lexis.operators import naive_bayes as nb
from lexis.plans import posts, posts_sql, tfidf_nb

# Four made-up labelled posts and three test texts.
TRAIN = [(0, 4, "good good movie"), (1, 4, "love this movie"), (2, 0, "bad movie"), (3, 0, "bad bad plot")]
TEST = [(10, 4, "good plot"), (11, 0, "bad love"), (12, 0, "unseen")]


def test_tfidf_and_scores_golden(spark):
    train = spark.createDataFrame(TRAIN, "id long, label long, text string")
    model = tfidf_nb.fit(train, "id")
    idf = {r.term: r.idf for r in model.idf.collect()}
    assert abs(idf["bad"] - 1.510826) < 1e-6 and abs(idf["movie"] - 1.223144) < 1e-6
    assert abs(idf["good"] - 1.916291) < 1e-6
    weights = {(r.id, r.term): r.value for r in tfidf_nb.document_weights(train, "id", model.idf).collect()}
    assert abs(weights[(0, "good")] - 0.952661) < 1e-6 and abs(weights[(0, "movie")] - 0.304035) < 1e-6
    assert abs(weights[(3, "plot")] - 0.535566) < 1e-6
    test = spark.createDataFrame(TEST, "id long, label long, text string")
    pred = {r.id: r for r in tfidf_nb.predict(model, test, "id").collect()}
    assert pred[10].prediction == 4 and abs(pred[10].score - -3.320541) < 1e-6
    assert pred[11].prediction == 0 and abs(pred[11].score - -3.148519) < 1e-6
    # No known word: priors tie, the smaller label wins.
    assert pred[12].prediction == 0 and abs(pred[12].score - math.log(0.5)) < 1e-9


def test_report_golden(spark):
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    df = spark.createDataFrame(rows, "label long, prediction long")
    rep = {r.row: r for r in metrics.classification_report(df).collect()}
    assert abs(rep["0"].precision - 0.6) < 1e-9 and abs(rep["1"].f1 - 0.727273) < 1e-6
    assert abs(rep["macro avg"].f1 - 0.696970) < 1e-6 and abs(rep["weighted avg"].f1 - 0.703030) < 1e-6
    assert rep["accuracy"].precision is None and abs(rep["accuracy"].f1 - 0.7) < 1e-9
    assert all(r.support == (4 if r.row == "0" else 6 if r.row == "1" else 10) for r in rep.values())
    assert abs(metrics.weighted_f1(df).first()[0] - 0.703030) < 1e-6
    assert abs(metrics.roc_auc_hard(df, 1, 0).first()[0] - 0.708333) < 1e-6


def test_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, 1), (0, 1)], "label long, prediction long")
    rep = {r.row: r for r in metrics.classification_report(df).collect()}
    assert rep["0"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].support == 0


def test_flagship_matches_sql(spark, small_dir):
    got = [r.asDict() for r in posts.tfidf_nb_report(spark, small_dir).collect()]
    con = duck(small_dir, "posts")
    cur = con.execute(posts_sql.CLASSIFICATION_REPORT_SQL)
    cols = [c[0] for c in cur.description]
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    close_rows(got, want, ["row"])


def test_predictions_match_sql(spark, small_dir):
    got = [r.asDict() for r in posts.naive_bayes_predict(spark, small_dir).collect()]
    cur = duck(small_dir, "posts").execute(posts_sql.NAIVE_BAYES_PREDICTIONS_SQL)
    cols = [c[0] for c in cur.description]
    close_rows(got, [dict(zip(cols, r)) for r in cur.fetchall()], ["post_id"])


def test_holdout_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "pid")
    from lexis.operators.sampling import holdout

    a = holdout(df, "pid", 42, 0.2)
    b = holdout(df.repartition(7), "pid", 42, 0.2)
    ta = {r.pid for r in a.where("is_test").collect()}
    tb = {r.pid for r in b.where("is_test").collect()}
    assert len(ta) == math.ceil(0.2 * 1003) and ta == tb
    # Grouped: each group holds out its own ceiling.
    g = holdout(df.withColumn("g", F.col("pid") % 3), "pid", 42, 0.2, by=["g"])
    counts = {r.g: r["count"] for r in g.where("is_test").groupBy("g").count().collect()}
    assert counts == {0: math.ceil(0.2 * 335), 1: math.ceil(0.2 * 334), 2: math.ceil(0.2 * 334)}


def test_features_that_carry_their_label_give_the_same_model(spark):
    rows = [(1, 4, "good", 2.0), (1, 4, "plot", 1.0), (2, 0, "bad", 1.0), (3, 0, "plot", 0.5)]
    carried = spark.createDataFrame(rows, "id long, label long, term string, value double")
    examples = carried.select("id", "label").distinct()
    found = [nb.fit(f, examples, carried.select("term"), "id")[0].collect() for f in (carried, carried.drop("label"))]
    assert len(found[0]) == 6 and {tuple(r) for r in found[0]} == {tuple(r) for r in found[1]}


def test_words_of_a_text_are_scored_where_they_are(spark):
    model = tfidf_nb.fit(spark.createDataFrame(TRAIN, "id long, label long, text string"), "id")
    pred = tfidf_nb.predict(model, spark.createDataFrame(TEST, "id long, label long, text string"), "id")
    plan = pred._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(term" not in plan and "Window" not in plan
