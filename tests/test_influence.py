"""Influence of mentioned accounts against a plain solution; all posts are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from lexis.plans.influence import mentioned_accounts

SCHEMA = "post_id long, sentiment long, text string, handle string, ingested_at timestamp"


def at(day):
    return dt.datetime(2026, 3, day)


def test_mentions_match_plain_solution(spark):
    rows = [
        (1, 4, "hi @Bob and @bob, @cat\u212a!", "Ann", at(1)),  # a Kelvin sign, which lower-cases to k, ends the name
        (2, 0, "@ann @bob", "cat", at(1)),
        (3, 0, "old @dan", "bob", at(1)), (3, 4, "new @cat", "bob", at(2)),  # only the later copy counts
        (4, 2, "me @BOB", "bob", at(1)),                                      # of oneself: no influence
        (5, 4, "mail x@dan or .@eve @", None, at(1)),
        (6, None, None, "fay", at(1)), (7, 0, "@ann", "fay", at(1)),
    ]
    got = {r.account: r for r in mentioned_accounts(spark.createDataFrame(rows, SCHEMA)).collect()}
    names = ["ann", "bob", "cat", "eve", "fay"]
    links = {("ann", "bob"): 1, ("ann", "cat"): 1, ("cat", "ann"): 1, ("cat", "bob"): 1, ("bob", "cat"): 1, ("fay", "ann"): 1}
    w = np.array([[links.get((u, v), 0) for v in names] for u in names], float)
    sums = w.sum(1, keepdims=True)
    chance = np.where(sums > 0, w / np.where(sums > 0, sums, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * chance.T, np.full(len(names), 0.15 / len(names)))
    assert {a: r.influence for a, r in got.items()} == {a: pytest.approx(x, rel=1e-5) for a, x in zip(names, want) if a != "fay"}
    assert {a: (r.posts, r.positive_share) for a, r in got.items()} == {"ann": (2, 0.0), "bob": (3, 0.5), "cat": (2, 1.0), "eve": (1, 1.0)}


def test_no_posts(spark):
    assert mentioned_accounts(spark.createDataFrame([], SCHEMA)).collect() == []
