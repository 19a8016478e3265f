"""Arrest forecasts against Newton's method on plainly built features; all incidents are made up for the test."""

import math
import random
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest
from lexis.plans.arrests import arrest_probabilities

SCHEMA = ("incident_id long, example_id string, text string, category string, district string, reported_at timestamp, "
          "lon double, lat double, arrested boolean, split string")


def incidents(n=80):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        split = "test" if i % 4 == 0 else "train"
        text = " ".join(rnd.choices(["theft", "auto", "petty", "fraud"], k=rnd.randint(0, 4))) + (" unseen" if split == "test" else "")
        lon, lat = (-120.5, 90.0) if i % 9 == 0 else (rnd.gauss(-100, 0.1), rnd.gauss(40, 0.1))
        arrested = rnd.random() < (0.7 if "theft" in text else 0.3)
        rows.append((i // 8 * 4 + i % 4, f"e{i}", text, rnd.choice(["A", "B", None]), rnd.choice(["N", "S", None]),
                     datetime(2026, 3, 2, rnd.choice([3, 9]), tzinfo=timezone.utc), lon, lat, arrested, split))
    return rows


def expected(rows):
    train = [r for r in rows if r[9] == "train"]
    df = Counter(w for r in train for w in set(r[2].split()))
    idf = {w: math.log((len(train) + 1) / (n + 1)) + 1 for w, n in df.items()}
    spots = np.array([r[6:8] for r in train if r[7] != 90])
    mean, sd = spots.mean(0), spots.std(0)

    def features(r):
        w = {t: n * idf[t] for t, n in Counter(r[2].split()).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out = {t: v / norm for t, v in w.items()} | {("hour", r[5].hour): 1.0} | {(c, r[c]): 1.0 for c in (3, 4) if r[c]}
        return out | ({} if r[7] == 90 else dict(zip(("lon", "lat"), (np.array(r[6:8]) - mean) / sd)))

    places = {t: i for i, t in enumerate(dict.fromkeys(t for r in train for t in features(r)))}
    x = np.zeros((len(rows), len(places) + 1))
    x[:, -1] = 1
    for i, r in enumerate(rows):
        for t, v in features(r).items():
            if t in places:
                x[i, places[t]] = v
    fit = np.array([r[9] == "train" for r in rows])
    a, y = x[fit], np.array([r[8] for r in train], float)
    penalty, w = np.diag([1e-4] * len(places) + [0.0]), np.zeros(len(places) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve(a.T * (p * (1 - p)) @ a / len(y) + penalty + 1e-12 * np.eye(len(w)), a.T @ (p - y) / len(y) + penalty @ w)
    best = {}
    for r, p in zip(rows, 1 / (1 + np.exp(-x @ w))):
        if r[9] == "test":
            arrested, top = best.get(r[0], (False, 0.0))
            best[r[0]] = (arrested or r[8], max(top, p))
    return best


def test_forecast_matches_plain_newton(spark):
    rows = incidents()
    got = {r.incident_id: (r.arrested, r.probability) for r in arrest_probabilities(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for key, (arrested, p) in want.items():
        assert got[key] == (arrested, pytest.approx(p, rel=1e-3))


@pytest.mark.parametrize("outcome", [False, True])
def test_training_rows_that_agree(spark, outcome):
    rows = [(*r[:8], outcome, r[9]) for r in incidents(12)]
    found = arrest_probabilities(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.arrested, r.probability) for r in found} == {(outcome, float(outcome))}


def test_without_training_rows(spark):
    rows = [r for r in incidents(12) if r[9] == "test"]
    assert {r.probability for r in arrest_probabilities(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
    assert arrest_probabilities(spark.createDataFrame([], SCHEMA)).collect() == []
