from pyspark.sql import functions as F

from lexis.functions import text as tx
from lexis.operators.features import hashed_counts


def test_hashed_counts_golden_values(spark):
    docs = spark.createDataFrame([(1, ["good", "love", "good", "café"], "a"), (2, [], "b"), (3, None, "c")], "id int, t array<string>, part string")
    found = hashed_counts(docs, "id", F.coalesce("t", F.array().cast("array<string>")), 10_000, carry=["part"])
    assert found.dtypes == [("id", "int"), ("part", "string"), ("term", "int"), ("count", "bigint")]
    assert {tuple(r) for r in found.collect()} == {(1, "a", 6168, 2), (1, "a", 6240, 1), (1, "a", 8061, 1)}


def test_split_hash_golden(spark):
    from lexis.functions.hashing import split_hash

    assert spark.range(1).select(split_hash(42, F.lit(7))).first()[0] == 1409445407


def test_tokenizers_golden(spark):
    text = "RT @Bob: Café isn't a 2nd_try http://t.co/x &amp;"
    df = spark.createDataFrame([(text,), (None,), ("   ",)], "text string")
    rows = df.select(tx.nonword_tokens("text").alias("n"), tx.whitespace_tokens("text").alias("w"),
                     tx.words("text").alias("t")).collect()
    assert rows[0].n == "rt bob caf isn t a 2nd_try http t co x amp".split()
    assert rows[0].w == "rt @bob: café isn't a 2nd_try http://t.co/x &amp;".split()
    assert rows[0].t == "rt bob café isn 2nd_try http co amp".split()
    for r in rows[1:]:
        assert r.n == [] and r.w == [] and r.t == []


def test_custom_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("the cat and the a an rt cat t",)], "text string")
    assert df.select(tx.custom_stopword_tokens("text")).first()[0] == ["cat", "and", "cat"]


def test_words_unicode(spark):
    # Letters of any script and digits count; combining marks and emoji split words.
    df = spark.createDataFrame([("ÉCOLE naïve 東京タワー x9 a 😀ok",)], "text string")
    assert df.select(tx.words("text")).first()[0] == ["école", "naïve", "東京タワー", "x9", "ok"]
