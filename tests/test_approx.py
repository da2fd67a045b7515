"""Approximate summaries against exact DuckDB answers, within their stated
error bounds."""

from __future__ import annotations

import pytest

from comparing import duck
from tableml.plans import approx
from tableml.plans.botnet import BOTNET_DISTINCT_IPS_SQL
from tableml.plans.ratings import GENRE_RATING_STATS_SQL


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_distinct_users_per_movie(spark, sf01):
    exact = dict(duck(sf01).execute(
        "SELECT movieId, count(DISTINCT userId) FROM ratings "
        "WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY 1").fetchall())
    got = {r.movieId: r.est_users for r in approx.approx_distinct_users_per_movie(spark, sf01)
           .collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[m] - n) <= 0.15 * n for m, n in exact.items()) / len(exact)
    assert within >= 0.99
    assert all(abs(got[m] - n) <= 0.1 * n for m, n in exact.items() if n <= 100)
    assert all(v >= 1 for v in got.values())


def test_rating_percentiles_per_genre(spark, sf01):
    con = duck(sf01)
    sql = GENRE_RATING_STATS_SQL.replace(
        "SELECT genre, count(DISTINCT latest.movieId) AS n_movies, count(*) AS n_ratings,\n"
        "       avg(rating) AS avg_rating",
        "SELECT genre, list(rating ORDER BY rating) AS vals")
    exact = dict(con.execute(sql).fetchall())
    got = {r.genre: (r.p50, r.p90) for r in approx.approx_rating_median_per_genre(spark, sf01)
           .collect()}
    assert set(got) == set(exact)
    for genre, vals in exact.items():
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[genre]):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_movies(spark, sf01):
    exact = duck(sf01).execute(
        "SELECT movieId, count(*) FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 "
        "GROUP BY 1 ORDER BY 2 DESC").fetchall()
    n = sum(c for _, c in exact)
    got = approx.approx_top_movies(spark, sf01).collect()
    counts = dict(exact)
    assert len(got) == 20
    assert all(abs(r.est_count - counts[r.movieId]) <= 0.001 * n for r in got)
    assert [r.est_count for r in got] == sorted((r.est_count for r in got), reverse=True)
    heavy = {m for m, c in exact if c > 0.01 * n}
    assert heavy <= {r.movieId for r in got} or len(heavy) > 20


def test_distinct_ips(spark, sf01):
    con = duck(sf01)
    base = BOTNET_DISTINCT_IPS_SQL.split("SELECT ip, count(*)")[0]
    per_feed = dict(con.execute(
        base + "SELECT feed, count(DISTINCT ip) FROM a WHERE ip IS NOT NULL GROUP BY feed")
        .fetchall())
    total = con.execute(base + "SELECT count(DISTINCT ip) FROM a WHERE ip IS NOT NULL") \
        .fetchall()[0][0]
    got = {r.feed: r.est_ips for r in approx.approx_distinct_ips(spark, sf01).collect()}
    assert abs(got.pop(None) - total) <= 0.05 * total
    assert set(got) == set(per_feed)
    assert all(abs(got[f] - n) <= 0.05 * n for f, n in per_feed.items())


def test_src_bytes_quantiles(spark, sf01):
    rows = duck(sf01).execute(
        "SELECT label, list(src_bytes ORDER BY src_bytes) FROM connections "
        "WHERE src_bytes IS NOT NULL GROUP BY label").fetchall()
    got = {r.label: (r.p50, r.p90, r.p99) for r in approx.approx_src_bytes_quantiles(spark, sf01)
           .collect()}
    for label, vals in rows:
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[label]):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
