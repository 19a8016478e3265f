"""Each posts job against its reference SQL, on the small tables and on the
tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from conftest import close_rows, duck
from lexis.plans import posts, posts_sql

# (job, reference SQL, key columns)
CASES = {
    "report": (posts.tfidf_nb_report, posts_sql.CLASSIFICATION_REPORT_SQL, ["row"]),
    "model": (posts.naive_bayes_fit, posts_sql.NAIVE_BAYES_MODEL_SQL, ["label", "term"]),
    "predictions": (posts.naive_bayes_predict, posts_sql.NAIVE_BAYES_PREDICTIONS_SQL, ["post_id"]),
    "confusion": (posts.confusion_matrix, posts_sql.CONFUSION_COUNTS_SQL, ["label", "prediction"]),
    "accuracy": (posts.accuracy, posts_sql.HELD_OUT_ACCURACY_SQL, []),
    "weighted_f1": (posts.weighted_f1, posts_sql.WEIGHTED_F1_SQL, []),
    "holdout": (posts.holdout_split, posts_sql.HELD_OUT_SPLIT_SQL, ["post_id"]),
    "hash_split": (posts.hash_split_posts, posts_sql.HASH_SPLIT_SQL, ["post_id"]),
    "labels": (posts.distinct_labels, posts_sql.DISTINCT_LABELS_SQL, ["label"]),
    "label_index": (posts.index_labels, posts_sql.INDEX_LABELS_SQL, ["label"]),
    "label_lengths": (posts.label_distribution, posts_sql.LABEL_DISTRIBUTION_SQL, ["label"]),
    "term_counts": (posts.term_counts_posts, posts_sql.TERM_COUNTS_SQL, ["post_id", "term"]),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql(spark, data_dir, case):
    job, sql, key = CASES[case]
    got_df = job(spark, data_dir)
    cur = duck(data_dir, "posts").execute(sql)
    cols = [c[0] for c in cur.description]
    assert got_df.columns == cols
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in got_df.collect()]
    assert len(got) == len(want)
    close_rows(got, want, key)
