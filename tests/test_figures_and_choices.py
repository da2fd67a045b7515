"""Restated daily figures, segment profiles, feature choice and suggested tags."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from comparing import assert_same_rows, duck

from tableml.models.cluster import PRODUCTS, segment_profile, wholesale_segment_profile
from tableml.models.selection import SIZES, connection_feature_selection
from tableml.models.tags import learn_tags, suggest_tags, tag_suggestions
from tableml.plans.arrivals import DAILY_RESTATEMENT_SQL, daily_restatement, daily_restatement_table
from tableml.plans.wholesale import read_wholesale_vectors_query
from tableml.sources.tables import CONNECTION_FEATURES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_days(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    days = daily_restatement_table(spark, base)
    assert_same_rows(days, duck(base), DAILY_RESTATEMENT_SQL)
    assert days.where("n_final <> n_published - n_repeats + n_late").count() == 0 and days.count() > 100


def test_a_day_closes_at_midnight(spark):
    def at(*when):
        return datetime(2024, 5, *when, tzinfo=timezone.utc)
    rows = [(1, 1, 4.0, at(1, 9), at(3, 23, 59, 59, 999999)), (1, 1, 4.0, at(1, 9), at(2)), (2, 1, 1.0, at(1, 10), at(4)),
            (3, 1, 5.0, at(2), at(2)), (3, 1, None, at(1), at(1)), (3, 1, 9.0, at(1), at(9)), (4, 1, 2.0, None, at(9))]
    arrivals = spark.createDataFrame(rows, "userId long, movieId long, rating double, ts timestamp, arrived_at timestamp")
    assert [tuple(r)[1:] for r in daily_restatement(arrivals).collect()] == [(2, 4.0, 1, 1, 2, 2.5)]
    assert daily_restatement(arrivals.where("userId = 1")).count() == 0  # no day has closed
    late = daily_restatement(arrivals.where("userId = 2")).first()
    assert (late.n_published, late.avg_published, late.n_late) == (0, None, 1)
    assert daily_restatement(arrivals.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_profile(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows, customers = wholesale_segment_profile(spark, base).collect(), read_wholesale_vectors_query(spark, base).collect()
    for i, product in enumerate(PRODUCTS):
        mine = [r for r in rows if r["product"] == product]
        total = sum(c.features[2 + i] for c in customers)
        assert sum(r.n for r in mine) == len(customers) and math.isclose(sum(r.spend_share for r in mine), 1)
        assert math.isclose(sum(r.n * r.mean_spend for r in mine), total)
        assert all(math.isclose(r.spend_share, r.lift * r.n / len(customers)) for r in mine)
    assert set(Counter(r.cluster for r in rows).values()) == {6}


def test_segment_without_spend(spark):
    rows = spark.createDataFrame([(0, [1.0, 1.0, 6.0, 0.0, 0.0, 0.0, 0.0, 0.0]), (1, [1.0, 2.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0])],
                                 "cluster int, features array<double>")
    got = {(r.cluster, r["product"]): tuple(r)[2:] for r in segment_profile(rows).collect()}
    assert got[0, "Fresh"] == (1, 6.0, 0.75, 1.5) and got[1, "Milk"] == (1, 0.0, None, None)


def test_feature_selection(spark, sf001):
    rows = connection_feature_selection(spark, sf001).collect()
    assert [r.n_features for r in rows] == list(SIZES)
    assert all(r.features == rows[-1].features[:r.n_features] for r in rows)
    assert sorted(rows[-1].features) == sorted(CONNECTION_FEATURES)
    assert all(0 <= r.test_error <= 1 for r in rows) and rows[-1].test_error <= 0.2 and rows[-2].test_error <= 0.2


def test_suggestions_equal_scoring_every_tag(spark):
    # Questions made up for the test.
    known = [(["a", "b"], ["x", "y"]), (["a"], ["x"]), (["b"], ["y", "z"]), (["c"], ["z"]), (["d"], ["w", "x"]), (["a"], [])]
    model = learn_tags(spark.createDataFrame(known, "tags array<string>, words array<string>"), 2)
    asked = {"1": ["x"], "2": [], "3": ["z", "w", "new"], "4": ["y", "x", "z"]}
    got = defaultdict(list)
    for r in suggest_tags(model, spark.createDataFrame(list(asked.items()), "Id string, words array<string>"), 3).orderBy("Id", "rank").collect():
        got[r.Id].append((r.tag, pytest.approx(r.score)))
    weights = defaultdict(dict)
    for r in model.collect():
        weights[r.tag][r.word] = r.weight
    assert len(weights) == 4 and max(map(len, weights.values())) <= 3
    for post, words in asked.items():
        scores = {tag: w[None] + sum(w.get(word, 0) for word in words) for tag, w in weights.items()}
        assert got[post] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_tags(spark, data_root, folder):
    run = tag_suggestions(spark, f"{data_root}/{folder}")
    lists = defaultdict(list)
    for r in run.suggestions.orderBy("Id", "rank").collect():
        lists[r.Id].append(r)
    assert lists
    for found in lists.values():
        assert [r["rank"] for r in found] == [1, 2, 3] and len({r.tag for r in found}) == 3
        assert found[0].score >= found[1].score >= found[2].score
    print(folder, run.shares.orderBy("rank").collect())
    assert run.shares.where("rank = 1").first().share_correct >= 0.7
