"""Polarization and latest-version selection against brute-force Python
statements of their rules, on generated ratings with NULLs, odd star
values, exact repeats and timestamp ties."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from collections import defaultdict

import pytest

from ormeau.plans import polarization, ratings

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz"


def generated_ratings(n: int, seed: int = 17) -> list[tuple]:
    """Made-up ratings: 25 users (user 1 heavy), 30 films, some NULLs and repeats."""
    rng = random.Random(seed)
    t0 = datetime.datetime(2020, 1, 1)
    stars = [0.5 * k for k in range(1, 11)] + [0.0, 4.25, 10.0, -1.0]
    rows = []
    for _ in range(n):
        user = 1 if rng.random() < 0.3 else rng.randint(2, 25)
        user = None if rng.random() < 0.02 else user
        movie = None if rng.random() < 0.02 else rng.randint(1, 30)
        rating = None if rng.random() < 0.03 else rng.choice(stars)
        rated = t0 + datetime.timedelta(days=rng.randint(0, 5))
        ingested = rated + datetime.timedelta(hours=rng.randint(0, 2))
        row = (user, movie, rating, rated, ingested)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


def brute_polarization(rows, min_n, t):
    by_user = defaultdict(list)
    for u, m, r, _, _ in rows:
        if u is not None and r is not None:
            by_user[u].append(r)
    mean = {u: sum(v) / len(v) for u, v in by_user.items()}
    per_film = defaultdict(list)
    for u, m, r, _, _ in rows:
        if u is None or m is None:
            continue
        per_film[m].append(None if r is None or u not in mean else r - mean[u])
    out = {}
    for m, resids in per_film.items():
        vals = [x for x in resids if x is not None]
        n = len(resids)
        std = statistics.stdev(vals) if len(vals) >= 2 else None
        prop = sum(1 for x in vals if x > 0) / n
        if std is None or n < min_n or not vals or not (min(vals) < -t and max(vals) > t):
            continue
        balance = 1 - 2 * abs(prop - 0.5)
        out[m] = (n, std, prop, balance, std * balance, sum(vals) / len(vals), min(vals), max(vals))
    return out


@pytest.mark.parametrize("min_n,t", [(5, 0.5), (20, 0.75), (40, 1.0)])
def test_polarization_matches_brute_force(spark, min_n, t):
    rows = generated_ratings(2500)
    got = {r.movie_id: r for r in polarization.polarization_scores(spark.createDataFrame(rows, SCHEMA), min_n, t).collect()}
    want = brute_polarization(rows, min_n, t)
    assert set(got) == set(want) and want
    for m, w in want.items():
        g = got[m]
        actual = (g.n, g.resid_std, g.prop_pos, g.balance, g.controversy, g.mean_resid, g.min_resid, g.max_resid)
        assert actual[0] == w[0]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(actual[1:], w[1:])), m


def test_current_ratings_match_brute_force(spark):
    rows = generated_ratings(2500, seed=23)
    versions = defaultdict(set)
    for u, m, r, rated, ingested in rows:
        if u is not None and m is not None and r is not None:
            versions[(u, m)].add((rated, ingested, r))
    want = {k: (max(v)[2], max(v)[0], max(v)[1], len(v)) for k, v in versions.items()}
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at, r.ingested_at, r.n_versions)
           for r in ratings.current_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_eligibility_grid_matches_brute_force(spark):
    rows = generated_ratings(2500)
    got = {(r.min_n, r.t): (r.n_eligible, r.max_controversy)
           for r in polarization.eligibility_grid(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 9
    for (min_n, t), (n, top) in got.items():
        want = brute_polarization(rows, min_n, t)
        assert n == len(want)
        if want:
            assert math.isclose(top, max(v[4] for v in want.values()), rel_tol=1e-9)
        else:
            assert top is None
