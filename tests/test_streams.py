"""Stream jobs over several micro-batches; all lines and posts are made up for the test."""

import datetime as dt
import json
import os

import pytest
from lexis.sources import envelopes as env
from lexis.sources import store
from lexis.streaming.ingest import EnvelopeIngest, line_stream, read_records, read_rejects, run_ingest


def at(second):
    return dt.datetime(2024, 1, 1, 0, 0, second)


def post(label, text):
    return json.dumps({"0": {"sentiment": label, "tweet": text}})


GOOD, BAD = post(4, "sunny happy day"), post(0, "rainy sad day")
#: Files in order of arrival: (line_id, second, value).  Line 1 comes again with an earlier time, line 2 with a later one.
FILES = [
    [(1, 9, GOOD), (2, 9, BAD), (3, 9, "{broken")],
    [],
    [(1, 3, GOOD), (4, 20, GOOD), (5, 20, BAD), (3, 4, "{broken")],
    [(2, 12, BAD), (6, 3, BAD), (7, 9, GOOD)],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lines"))
    for i, rows in enumerate(FILES):
        part = spark.createDataFrame([(n, "sentiment", at(s), v) for n, s, v in rows], env.LINE_SCHEMA).coalesce(1).toPandas()
        path = os.path.join(root, f"{i}.parquet")
        part.astype({"received_at": "datetime64[us]"}).to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def seconds(rows):
    return sorted((r.line_id, r.received_at.second) for r in rows.collect())


def test_earliest_delivery_wins_over_micro_batches_and_restarts(spark, folder, tmp_path):
    for name, fail in (("plain", None), ("crashed", 2)):
        root = str(tmp_path / name)
        if fail is not None:
            with pytest.raises(Exception, match="stopped inside micro-batch"):
                run_ingest(spark, folder, root, fail_batch=fail)
        run_ingest(spark, folder, root)
        run_ingest(spark, folder, root)
        assert seconds(read_records(spark, root)) == [(1, 3), (2, 9), (4, 20), (5, 20), (6, 3), (7, 9)]
        assert seconds(read_rejects(spark, root)) == [(3, 4)]


def test_a_backlog_of_small_files_is_one_micro_batch(spark, folder, tmp_path):
    root = str(tmp_path / "backlog")
    run_ingest(spark, line_stream(spark, folder), root)
    assert len(store.list_dirs(spark, f"{root}/records")) == 1
    assert seconds(read_records(spark, root)) == [(1, 3), (2, 9), (4, 20), (5, 20), (6, 3), (7, 9)]


def test_any_streaming_frame_can_be_the_source(spark, folder, tmp_path):
    root = str(tmp_path / "frame")
    frame = spark.readStream.schema(env.LINE_SCHEMA).parquet(folder).where("line_id <> 7")
    run_ingest(spark, frame, root)
    assert [n for n, _ in seconds(read_records(spark, root))] == [1, 2, 4, 5, 6]


def test_a_micro_batch_reads_its_source_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    values = ['{"0":{"tweet":"one"}}', "no envelope", None]  # made up for the test
    lines = spark.createDataFrame([(n, "sentiment", dt.datetime(2024, 1, 1), v) for n, v in enumerate(values)], env.LINE_SCHEMA)
    body = EnvelopeIngest(str(tmp_path))
    body(lines.mapInArrow(counted, lines.schema), 0)
    assert read.value == len(values)
    assert read_records(spark, str(tmp_path)).count() == 1 and read_rejects(spark, str(tmp_path)).count() == 2
