"""Corpus operators against brute force and round trips.  All rows are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexis.llm import mixing, near_dedup, packing, privacy, quality, sharding, token_files, topk, url_filter, vector_dedup
from lexis.llm.common import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    draw = random.Random(seed)
    return [f"{draw.choice('bcdfgklmnprst')}{draw.choice('aeiou')}{draw.randrange(900)}" for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if i % 7 == 6 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_quality_tells_good_from_poor_and_accepts_odd_rows(spark):
    good = [" ".join(words(i, 60)) for i in range(60)]
    poor = [" | ".join(words(i, 60)).upper() for i in range(60, 120)]
    frame = docs(spark, good + poor + [None, "", "x" * 200_000])
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(frame.withColumn("score", F.lit("own")), labels)
    assert kept.columns == [*frame.columns, "score"]
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) <= ids and not ids & set(range(60, 120))


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "b", "b", "b", None]), draw.randrange(200)) for i in range(3000)]
    mixed = mixing.mix_sources(Scratch(spark, "test"), spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == 3000 and all(0 <= r.copies <= 2 for r in mixed)
    by = {}
    for r in mixed:
        by.setdefault(r.source, []).append(r)
    assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for v in by.values():
        assert v[0].target <= 2 * v[0].source_size + 1e-6
        assert abs(sum(r.copies * r.size for r in v) - v[0].target) <= 400


def test_mixed_documents_keep_their_rows(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(words(i, draw.randrange(40))), "en", draw.choice(["a", "b", None]), i) for i in range(400)]
    rows += [(None, "x y", "en", None, 1), (None, None, "en", "a", 2), rows[0], rows[0]]
    frame = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("own"))
    sizes = [len(r[1].split()) if r[1] else 0 for r in rows]
    mixed = mixing.mixed_documents(frame).collect()
    assert {tuple(r)[:5] for r in mixed} <= set(rows) and {r.copies for r in mixed} == {"own"}
    assert abs(sum(len((r.text or "").split()) for r in mixed) - 1.5 * sum(sizes)) <= 120


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(40, 64))
    x = np.vstack([x, x[:20] + 0.15 * draw.normal(size=(20, 64)), x[:5], np.zeros((1, 64))])
    rows = [(i, i % 2 if i < 40 else (i - 40) % 20 % 2, v.tolist()) for i, v in enumerate(x)]
    rows += [(100, None, x[0].tolist()), (101, 0, None), (102, 0, [float("nan")] * 64)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    u = x[:-1] / np.linalg.norm(x[:-1], axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (np.array([r[1] for r in rows[:65]])[:, None] == [r[1] for r in rows[:65]])
    assert [got[i].n_links for i in range(65)] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (65, 100, 101, 102))


def test_vector_pairs_at_the_limit_are_found(spark, monkeypatch):
    """Most vectors of a large table are not among those that the codes are learned from."""
    monkeypatch.setattr(vector_dedup, "SAMPLE", 1000)
    draw = np.random.default_rng(5)
    x, y = draw.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    rows = [(i, 0, v.tolist()) for i, v in enumerate(np.vstack([x, 0.9301 * x + math.sqrt(1 - 0.9301 ** 2) * y]))]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    assert found.where("n_links = 1").count() > 0.95 * len(rows)


def test_top_k_equals_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(300, 40))
    x[7] = x[3]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None)], "vec_id long, embedding array<double>")
    found = topk.top_k(Scratch(spark, "test"), frame.where("vec_id % 50 = 0"), frame).collect()
    whole = np.floor(256 * x).astype(int)
    for q in range(0, 300, 50):
        s = whole @ whole[q]
        want = [(i, s[i]) for i in np.lexsort((np.arange(300), -s)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == want


def test_personal_data_is_found_and_removed(spark):
    # Invented addresses and numbers.
    tell = "the zebrafarm of ann@x.example.org lies far off"
    texts = [f"{tell} {' '.join(words(i, 30))}" for i in range(4)] + [" ".join(words(i, 30)) for i in range(10, 60)]
    texts += ["ip 10.0.0.1 and 300.1.1.1, card 4111 1111 1111 1111 or 4111111111111112, call +1 (555) 010-9999", None, "", "a@" + "b." * 5000 + "c_d@e.f é ip 1.2.3.4"]
    frame = docs(spark, texts)
    found = {r.doc_id: r for r in privacy.find_disclosures(Scratch(spark, "test"), frame).collect()}
    numbers = found[54]
    assert [(s.kind, s.value) for s in numbers.spans] == [("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(texts[54][s.start:s.end] == s.value for s in numbers.spans)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert [(s.start, s.end) for s in found[57].spans if s.kind == "email"] == [m.span() for m in email.finditer(texts[57])]
    assert "zebrafarm" in {s.value for s in found[0].term_spans} and not found[10].term_spans
    clean = {r.doc_id: r for r in privacy.without_personal_data(frame).collect()}
    assert "zebrafarm" not in clean[0].text and "<EMAIL>" in clean[0].text and clean[0].n_chars == len(clean[0].text)
    assert clean[10].text == texts[10] and clean[55].text is None and "300.1.1.1" in clean[54].text


def test_address_that_holds_a_disclosing_word_is_removed_whole(spark):
    # Invented addresses.
    texts = [f"write to zebrafarm: ann@zebrafarm.org {' '.join(words(i, 30))}" for i in range(4)] + [" ".join(words(i, 30)) for i in range(10, 60)]
    clean = {r.doc_id: r.text for r in privacy.without_personal_data(docs(spark, texts)).collect()}
    assert all(clean[i].endswith(f"<WORD>: <EMAIL> {' '.join(words(i, 30))}") for i in range(4))


def test_words_far_from_a_value_and_short_names_disclose_it(spark):
    # Invented names, addresses and numbers.
    texts = [f"Kim {' '.join(words(i, 60))} 我们问金小明吧{'很好' * (i % 2)} {' '.join(words(i + 100, 60))} +1 555 010 9999" for i in range(4)]
    texts += [f"the 我们 {' '.join(words(i, 60))}" for i in range(10, 60)] + ["the kimono of ann@x.example.org"] * 5
    found = {r.doc_id: r for r in privacy.find_disclosures(Scratch(spark, "test"), docs(spark, texts)).collect()}
    for i in range(4):
        marked = "".join(s.value for s in found[i].term_spans)
        assert "Kim" in marked and "小明" in marked
        assert all(texts[i][s.start:s.end] == s.value for s in found[i].term_spans)
    assert not any(found[i].term_spans for i in range(4, len(texts)))


def test_disclosing_words_equal_a_plain_count(spark):
    # Invented names and addresses.  "farm" and "ann" are told by one text, "mole" by four; "bo" is too common.
    texts = [f"Farm of Ann and bo: ann.farm.bo@x.example.org {' '.join(words(1, 20))}"]
    texts += [f"mole {' '.join(words(i, 20))} +1 555 010 9999" for i in range(2, 6)] + ["a mole without a number"]
    texts += [f"{'bo ' * (i % 2)}{' '.join(words(i, 20))}" for i in range(10, 110)]
    email, phone, word = re.compile(r"[a-z.]+@[a-z.]+"), re.compile(r"\+[0-9 ]+"), re.compile(r"[a-z0-9]+")
    whole = [set(word.findall(t.lower())) for t in texts]
    outside = [set(word.findall(phone.sub(" ", email.sub(" ", t.lower())))) for t in texts]
    inside = [set(email.findall(t)) | set(phone.findall(t)) for t in texts]
    marked, total = [set() for _ in texts], len(texts)
    for value in set().union(*inside):
        held = [i for i in range(total) if value in inside[i]]
        for w in set().union(*(outside[i] for i in held)):
            both, all_with = sum(w in outside[i] for i in held), sum(w in t for t in whole)
            share = math.log(both * total / len(held) / all_with) / math.log(total / len(held))
            if both >= 3 and share >= 0.8:
                places = range(total)
            elif "@" in value and w in re.findall("[a-z]+", value.split("@")[0]) and share >= 0.5:
                places = held
            else:
                continue
            for i in places:
                marked[i] |= {w} & whole[i]
    found = {r.doc_id: {s.value.lower() for s in r.term_spans} for r in privacy.find_disclosures(Scratch(spark, "test"), docs(spark, texts)).collect()}
    assert found == dict(enumerate(marked))
    assert marked[0] == {"farm", "ann"} and marked[5] == {"mole"}


def test_near_copies_form_groups(spark):
    base = words(1, 400)
    edited = base[:200] + ["changed"] + base[201:]
    texts = [" ".join(base), " ".join(words(2, 400)), " ".join(edited), " ".join(base).upper(), None, "", "one two", None, "one two", " ".join(base[:200] + words(3, 200))]
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs(spark, texts).select("doc_id", "text")).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 6, 9: 9}


def test_groups_equal_all_pairs_compared(spark):
    """Copies with 1 to 6 changed words each: many pairs lie just above or below the limit."""
    draw, texts = random.Random(8), []
    for base in (words(20, 300), words(21, 300)):
        for i in range(40):
            copy = list(base)
            for at in draw.sample(range(300), 1 + i % 6):
                copy[at] = f"new{draw.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    table = docs(spark, texts).select("doc_id", "text")
    weights, made = near_dedup.common_weights(Scratch(spark, "test"), table), near_dedup.Shingler()
    sets = [near_dedup.features(made.shingles(made.words(t)), weights) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.similarity(sets[i], sets[j]) >= near_dedup.SIMILAR:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(table).collect()}
    assert got == dict(enumerate(group))


def test_packed_pieces_give_the_documents_back(spark):
    from tokenizers import Tokenizer

    texts = [" ".join(words(i, 5 + 37 * i % 1500)) for i in range(60)] + [None, "", "<|endoftext|> a  b\n\n c", " " * 2_000_000 + "x"]
    frame = docs(spark, texts)
    pieces = packing.packed_sequences(frame).collect()
    library = Tokenizer.from_file(packing.tokenizer_file("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u2") for p in own]).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_patterns_hold_each_piece_once():
    draw = random.Random(4)
    need = {s: draw.randrange(1, 5000) for s in draw.sample(range(1, 257), 90)}
    found = packing.solve_patterns(need, 256)
    assert {s: sum(p.get(s, 0) * n for p, n in found) for s in need} == need
    assert all(sum(s * n for s, n in p.items()) <= 256 for p, _ in found)
    assert sum(n for _, n in found) <= 1.01 * max(sum(s * n for s, n in need.items()) / 256, sum(n for s, n in need.items() if s > 128)) + 90


def test_shards_are_even_and_stay_put(spark):
    names = [f"n{i}" for i in range(20)]
    before, after = sharding.fill_slots(names), sharding.fill_slots(names[:-1])
    assert max(map(before.count, names)) - min(map(before.count, names)) <= 1
    assert sum(a != b for a, b in zip(before, after)) / len(before) < 0.15
    placed = sharding.place(spark.range(100).withColumn("slot", F.lit("own")), names, F.col("id"))
    assert placed.count() == 100


def test_shards_hold_all_documents(spark, tmp_path):
    frame = docs(spark, [" ".join(words(i, 5)) for i in range(200)] + [None, ""]).union(docs(spark, ["again", None]))
    placed = sharding.place(frame, ["a", "b", "c"], F.col("doc_id"))
    sharding.write_shards(placed, str(tmp_path / "shards"), rows_per_file=10)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select(*placed.columns).collect())) == sorted(map(str, placed.collect()))
    assert back.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_token_files_give_the_ids_back(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [" ".join(words(i, 400)) for i in range(30)] + [
        None, "", "a\0 b  c", "Ünï  x", "Don't STOP, word.com;x !?", "I\u0307 İ e\u0301. E\u0301,n\u0303 ΑΣ Σ.", "<|ENDOFTEXT|> <|endoftext|>, A",
        "a\u00a0b\u2003c\x1cd\x85e\x0bf", "12,5.x 'S's", ".\u0338=\u0338 a\u0338, fi K K"]
    path = packing.tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(token_files.tokenise(docs(spark, texts), path), str(tmp_path / "files"))
    library, start = Tokenizer.from_file(path), 0
    for r in sorted(token_files.read_tokens(spark, str(tmp_path / "files")).collect(), key=lambda r: r.doc_id):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_codes_are_short_and_limited():
    counts = {i: 1 << i for i in range(30)}
    bits = token_files.code_lengths(counts, 8)
    assert max(bits.values()) <= 8 and math.isclose(sum(2.0 ** -b for b in bits.values()), 1)
    assert token_files.code_lengths({0: 5, 1: 2, 2: 1, 3: 1}) == {0: 1, 1: 2, 2: 3, 3: 3}


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/en/12", "http://b.org/", "http://notorg", None, "plain", "http://x.com/de/1#a", "http://x.com/fr/", "http://c.org?q=/"]
    frame = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.judge_urls(Scratch(spark, "test"), frame).collect()}
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None, "com/de/", "com/fr/", None]
    assert (got[0].host, got[0].path, got[4].host, got[5].path, got[8].path) == ("a.example.org", "/es/1", "", "", "")
    assert [got[i].verdict for i in (0, 1, 2, 6, 7)] == ["block", "block", "allow", "block", "allow"]
    assert all(r.verdict in ("allow", "block") for r in got.values())


def test_urls_are_judged_by_all_that_the_rules_say_of_their_site(spark):
    urls = [f"http://s{i}.com/{'de' if i % 2 else 'fr'}/{j}" for i in range(100, 400) for j in range(5)]
    first = spark.createDataFrame([(u,) for u in urls], "url string").orderBy(F.xxhash64("url")).first().url
    frame = spark.createDataFrame([(u,) for u in urls + [first] * 100 + [f"http://s{i}.com/it/1" for i in range(100, 400)]], "url string")
    got = url_filter.judge_urls(Scratch(spark, "test"), frame, max_examples=90).where("rule is null").collect()
    assert len(got) == 300 and all(r.verdict == ("block" if int(r.host[1:4]) % 2 else "allow") for r in got)


def test_urls_of_unknown_sites_are_judged_by_how_they_are_written(spark):
    draw = random.Random(8)
    def url(bad, rest):  # every site has one URL, so its suffix says nothing about itself
        return f"http://{'-'.join(words(draw.random(), 4 if bad else 1))}{draw.randrange(10 ** 6)}.com/{rest}/" + (f"{draw.randrange(10 ** 9)}?a=1&b=2&c=3" if bad else "page")
    kinds = [draw.random() < 0.3 for _ in range(1500)]
    urls = [url(bad, "it" if i % 5 == 0 else "de" if bad else "fr") for i, bad in enumerate(kinds)]
    got = {r.i: r for r in url_filter.judge_urls(Scratch(spark, "test"), spark.createDataFrame(list(enumerate(urls)), "i long, url string")).collect()}
    hidden = [i for i in got if got[i].rule is None]
    assert len(hidden) == 300 and sum((got[i].verdict == "block") == kinds[i] for i in hidden) >= 290


@pytest.mark.parametrize("run", [
    lambda d, s: quality.keep_good(d, d.selectExpr("doc_id", "1 quality")), lambda d, s: mixing.mixed_documents(d),
    lambda d, s: vector_dedup.near_duplicate_vectors(d.selectExpr("doc_id vec_id", "1 label", "array(1d) embedding")),
    lambda d, s: topk.top_k(s, *[d.selectExpr("doc_id vec_id", "array(1d) embedding")] * 2), lambda d, s: privacy.without_personal_data(d),
    lambda d, s: near_dedup.first_of_each_group(d), lambda d, s: packing.packed_sequences(d), lambda d, s: sharding.place(d, ["a"], F.col("doc_id")),
    lambda d, s: url_filter.judge_urls(s, d.selectExpr("text url"))], ids=str)
def test_empty_tables_give_empty_results(spark, run):
    assert run(docs(spark, ["x"]).where("doc_id < 0"), Scratch(spark, "empty")).count() == 0
