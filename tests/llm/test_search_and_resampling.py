"""Word search, resampling and byte-level BPE against brute force and the public library.  All rows are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from lexis.llm import byte_bpe, lexical_search, resampling

ODD = [None, "", " ", "ß ÄÖ é", "x" * 70_000, "don't  stop\t\n now", "a-b_c 12.5", "\x00nul \x7f del", "日本 語", "ab " * 3000]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    word = [f"{a}{b}{c}" for a in "bdk" for b in "aeiou" for c in ("", "n", "Ré", "st")]
    return ODD + [" ".join(draw.choices(word, [1 / (i + 1) for i in range(len(word))], k=draw.randrange(60))) for _ in range(300)] + ["ban kest"] * 14


def frame(spark, texts):
    """With columns that the operators use for themselves."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, score string, rank int").repartition(3)


def test_tree_encoding_equals_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.load_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode_documents(byte_bpe.encode_documents(frame(spark, texts), path), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or "") and bytes(got[i].data).decode() == (text or "")

    tree, draw = byte_bpe.TreeEncoder(ranks, leaf=2), random.Random(0)  # short leaves: nearly every token crosses a border
    for letters in ("ab", "aeinthr '", " \n\tx", "0123", "ñß日本", "!?.-'=", "etaoinshrdlu"):
        for _ in range(300):
            text = "".join(draw.choices(letters, k=draw.choice([3, 12, 90])))
            assert tree.encode(text) == library.encode_ordinary(text)
    assert tree.encode(" " * 100_000 + "x") == byte_bpe.TreeEncoder(ranks).encode(" " * 100_000 + "x")
    assert byte_bpe.encode_documents(frame(spark, []), path).count() == 0


def search_plainly(texts, queries, top):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for t in [*texts, *queries]]
    docs, asked = terms[:len(texts)], terms[len(texts):]
    n, total = sum(map(bool, docs)), sum(map(len, docs))
    rows = []
    for item, query in enumerate(asked):
        scores = []
        for i, doc in enumerate(docs):
            m, score = 10 + 90 * len(doc) * n // total, 0
            for t in set(query) & set(doc):
                df = sum(t in d for d in docs)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10 ** 9 * doc.count(t) // (1000 * doc.count(t) + 8 * m))
            scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return rows


@pytest.mark.parametrize("settings", [{}, {"SEGMENT": 3000, "BLOCK": 2, "QUERIES": 4}])
def test_search_equals_brute_force(spark, texts, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(lexical_search, name, value)
    monkeypatch.setattr(lexical_search.read_best, "__defaults__", (1, settings.get("BLOCK", 64)))
    monkeypatch.setattr(lexical_search.index_segments, "__defaults__", (settings.get("SEGMENT", 1 << 24),))
    queries = ["ban kest", "BAN ban dé 12", None, "", "nothing here", "a x ab", texts[12], " ".join(texts[20:30]), "é 日本"]
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    got = lexical_search.search(frame(spark, texts), asked, 10).collect()
    assert sorted(map(tuple, got)) == search_plainly(texts, queries, 10)


def test_search_without_rows(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    asked = spark.createDataFrame([(1, "ban")], "item_id long, text string")
    assert lexical_search.search(frame(spark, texts), none).count() == 0
    assert lexical_search.search(frame(spark, []), asked).count() == 0


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_a_plain_count(spark, texts):
    target = ["ban kest ban", None, "dest best est", "ß äö"]
    got = {r.doc_id: r for r in resampling.resample(frame(spark, texts), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    found = [runs(t) for t in texts]
    s, t = (np.bincount(np.array([b for _, bs in some for b in bs], int), minlength=10000) for some in (found, map(runs, target)))
    gains = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10000) / ((a + 1) * (t.sum() + 10000)))) for a, b in zip(s.tolist(), t.tolist())]
    drawn = []
    for i, (n, buckets) in enumerate(found):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = sum(gains[b] for b in buckets) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(buckets), sum(gains[b] for b in buckets), score)
        drawn += [(-score, i)] * (n >= 20)
    best = {i: rank for rank, (_, i) in enumerate(sorted(drawn)[:5 * len(drawn) // 100], 1)}
    assert best and {i: r.rank for i, r in got.items() if r.rank} == best


def test_resampling_without_rows(spark, texts):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(frame(spark, []), none).count() == 0
    assert resampling.resample(frame(spark, texts), none).count() == len(texts)


def test_run_table_tells_equal_digests_apart():
    words = [b"%d" % (i % 50) * (1 + i % 7) for i in range(700)]
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    table = resampling.RunTable(b" ".join(words) + b" ", ends - [len(w) for w in words], ends, 10000, digest=lambda run: len(run) % 3)
    assert all((table.slot[i] == table.slot[j]) == (words[i] == words[j]) for i in range(0, 700, 7) for j in range(700))
    assert [table.count[s] for s in table.slot] == [words.count(w) for w in words]
    assert [table.bucket[s] for s in table.slot] == [zlib.crc32(w) % 10000 for w in words]
