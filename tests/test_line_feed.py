"""A feed of bare text lines; all lines are made up for the test."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lexis.streaming.feed import outcome_counts, score_lines


def line(*records):
    return json.dumps({str(i): {"sentiment": label, "tweet": text} for i, (label, text) in enumerate(records)})


GOOD, BAD, NONE = line((4, "sunny day")), line((0, "rainy day"), (4, "rain again")), line((None, "sunny"))
LINES = [GOOD, GOOD, BAD, "{broken", "", NONE, GOOD, "{}", BAD, '"text"']
EXPECTED = Counter({(4, 4): 3, (0, 0): 2, (4, 0): 2, (None, 4): 1})


def by_word(docs):
    """Stands in for a model: 4 for texts with 'sunny'."""
    return docs.select("rid", F.when(F.col("text").contains("sunny"), 4).otherwise(0).alias("prediction"))


def write(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write("".join(f"{x}\n" for x in lines))
    os.utime(path, (when, when))


def counted(spark, root):
    return Counter({(r.label, r.prediction): r.records for r in outcome_counts(spark, root).collect()})


@pytest.mark.parametrize("files", [1, 4])
def test_counts_do_not_follow_files_batches_and_restarts(spark, tmp_path, files):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.mkdir(folder)
    feed = spark.readStream.option("maxFilesPerTrigger", 1).text(folder)
    for i in range(files):
        write(folder, f"{i}.txt", LINES[i::files], 1_700_000_000 + i)
        if i % 2:
            score_lines(feed, root, by_word, interval=None)
    score_lines(feed, root, by_word, interval=None)
    assert counted(spark, root) == EXPECTED
    assert spark.read.parquet(f"{root}/rejects").count() == 3
    reports = spark.read.parquet(f"{root}/metrics").where("row = 'accuracy'").agg(F.sum("support")).first()[0]
    assert reports == 7


def test_a_batch_that_fails_half_way_is_repeated_whole(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.mkdir(folder)
    write(folder, "a.txt", LINES[:5], 1_700_000_000)
    feed = spark.readStream.text(folder)

    def broken(docs):
        raise RuntimeError("the model is gone")

    with pytest.raises(Exception, match="the model is gone"):
        score_lines(feed, root, broken, interval=None)
    write(folder, "b.txt", LINES[5:], 1_700_000_001)
    score_lines(feed, root, by_word, interval=None)
    assert counted(spark, root) == EXPECTED


def test_a_timed_run_stops_and_the_next_goes_on(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.mkdir(folder)
    feed = spark.readStream.text(folder)
    score_lines(feed, root, by_word, interval="1 second", timeout=1)  # nothing there yet
    assert counted(spark, root) == Counter()
    write(folder, "a.txt", LINES[:5], 1_700_000_000)
    score_lines(feed, root, by_word, interval="1 second", timeout=4)
    write(folder, "b.txt", LINES[5:], 1_700_000_001)
    score_lines(feed, root, by_word, interval=None)
    assert counted(spark, root) == EXPECTED
