"""Term counts."""

from pyspark.sql import functions as F

from lexis.operators.features import term_counts


def test_terms_are_counted_without_a_shuffle(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, ["c"]), (4, None)], "id long, tokens array<string>")
    found = term_counts(docs, "id", F.col("tokens"))
    assert {tuple(r) for r in found.collect()} == {(1, "a", 1), (1, "b", 2), (3, "c", 1)}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
