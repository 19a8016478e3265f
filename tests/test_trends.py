"""Hashtag weeks, the spam cut-off curve and incident categories with time features."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from lexis.operators.metrics import cutoff_curve
from lexis.plans.incidents import hour_category_report
from lexis.plans.tags import tag_weeks


def at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_tag_weeks(spark):
    # Made-up posts: repeats, case, entities, tags without letters, a week without posts.
    rows = [
        (4, "#Sun and #sun again", at(2026, 3, 2)),           # Monday 00:00
        (0, "(#SUN) #2026 &#39;x a#no #1st", at(2026, 3, 8, 23, 59)),  # Sunday of the same week
        (0, "##sun", at(2026, 3, 16)),
        (2, "#sun", at(2026, 3, 16)),                          # neutral posts do not count
        (4, "no tag #", at(2026, 3, 16)),
    ]
    got = {(r.week_start, r.tag): (r.posts, r.positive_share, r.share_change) for r in
           tag_weeks(spark.createDataFrame(rows, "label long, text string, posted_at timestamp")).collect()}
    assert got == {
        (date(2026, 3, 2), "sun"): (2, 0.5, None),
        (date(2026, 3, 2), "1st"): (1, 0.0, None),
        (date(2026, 3, 16), "sun"): (1, 0.0, -0.5),
    }


@pytest.mark.parametrize("n", [0, 1, 400])
def test_cutoff_curve_matches_brute_force(spark, n):
    rnd = random.Random(5)
    rows = [(rnd.choice([0.0, 1.0, 0.29, 0.57, 0.285, round(rnd.random(), 9)]), rnd.random() < 0.4) for _ in range(n)]
    got = {r.cutoff_percent: r for r in cutoff_curve(spark.createDataFrame(rows, "p double, positive boolean")).collect()}
    assert sorted(got) == list(range(101))
    pos, neg = [p for p, y in rows if y], [p for p, y in rows if not y]
    area = sum((a > b) + (a == b) / 2 for a in pos for b in neg) / (len(pos) * len(neg)) if pos and neg else None
    for c, r in got.items():
        tp, fp = sum(p >= c / 100 for p in pos), sum(p >= c / 100 for p in neg)
        assert (r.positives, r.negatives) == (tp, fp)
        assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0)
        assert r.recall == pytest.approx(tp / len(pos) if pos else 0)
        assert r.false_alarm_rate == pytest.approx(fp / len(neg) if neg else 0)
        assert r.roc_area == (None if area is None else pytest.approx(area))


def test_hour_category_report_matches_plain_loop(spark):
    # Made-up incidents; the word "monday" must stay apart from the weekday.
    rnd = random.Random(9)
    words, days = ["theft", "auto", "monday", "petty", "fraud"], ["Monday", "Friday"]
    rows = []
    for i in range(60):
        label = rnd.choice("AAB")
        text = " ".join(rnd.choices(words, weights=[5, 1, 2, 1, 1] if label == "A" else [1, 3, 1, 1, 4], k=rnd.randint(0, 4)))
        split = "test" if i % 3 == 0 else "train"
        rows.append((f"i{i}", label, text + (" unseen" if split == "test" else ""), at(2026, 3, 2, (3 if label == "A" else 9) + i % 2), rnd.choice(days), split))
    ex = spark.createDataFrame(rows, "example_id string, label string, text string, reported_at timestamp, day_of_week string, split string")
    got = {r.row: r for r in hour_category_report(ex).collect()}

    train = [r for r in rows if r[5] == "train"]
    seen = Counter(w for r in train for w in set(r[2].split()))
    idf = {w: math.log((len(train) + 1) / (n + 1)) + 1 for w, n in seen.items()}

    def features(r):
        w = {t: n * idf[t] for t, n in Counter(r[2].split()).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        return {t: v / norm for t, v in w.items()} | {("hour", r[3].hour): 1.0, ("day", r[4]): 1.0}

    sums, sizes = defaultdict(Counter), Counter(r[1] for r in train)
    for r in train:
        sums[r[1]].update(features(r))
    known = set().union(*sums.values())

    def score(r, c):
        total = sum(sums[c].values()) + len(known)
        return round(math.log(sizes[c] / len(train)) + sum(v * math.log((sums[c][t] + 1) / total) for t, v in features(r).items() if t in known), 9)

    pairs = Counter((r[1], max(sorted(sizes), key=lambda c: score(r, c))) for r in rows if r[5] == "test")
    for c in sizes:
        truth, found = (sum(n for p, n in pairs.items() if p[side] == c) for side in (0, 1))
        assert got[c].support == truth
        assert got[c].recall == pytest.approx(pairs[c, c] / truth)
        assert got[c].precision == pytest.approx(pairs[c, c] / found if found else 0)
    assert got["accuracy"].f1 == pytest.approx(sum(n for (a, b), n in pairs.items() if a == b) / 20)
