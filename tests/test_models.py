"""Ratings, graph, sketches, sequences and models against brute force."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gamelake.operators.components import connected_components
from gamelake.plans import analytics as A
from gamelake.plans import models as M
from gamelake.plans.load import MatchLoad
from gamelake.plans.reports import player_match_stats


@pytest.fixture(scope="module")
def ctx(spark, odd_dir):
    load = MatchLoad.from_landed(spark, odd_dir)
    return load, load.tables()


def _games(t):
    pm = t["player_info"].join(t["matches"], "match_id").toPandas()
    return pm.sort_values(["datetime", "match_id"])


def test_elo_matches_sequential_replay(ctx):
    _, t = ctx
    got = {r["champion"]: (r["contests"], r["rating"]) for r in M.champion_elo_ratings(t, chunk_rows=37).collect()}
    rows = M.lane_contests(t).toPandas().sort_values(["datetime", "match_id", "username"])
    r, n = defaultdict(lambda: 1500.0), defaultdict(int)
    for champ, opp, win in zip(rows["champ"], rows["opp"], rows["win"]):
        for c in {champ, opp}:
            n[c] += 1
        if champ == opp:
            continue
        a, b = (champ, opp) if win else (opp, champ)
        e = 1 / (1 + 10 ** ((r[b] - r[a]) / 400))
        r[a], r[b] = r[a] + 32 * (1 - e), r[b] - 32 * (1 - e)
    assert set(got) == set(n)
    for c in n:
        assert got[c][0] == n[c]
        assert got[c][1] == pytest.approx(r[c], abs=1e-9)


def test_bradley_terry_gradient_vanishes(ctx):
    _, t = ctx
    ratings = {r["champion"]: r["rating"] for r in M.champion_strength_ratings(t).collect()}
    rows = M.lane_contests(t).toPandas()
    grad = defaultdict(float)
    for w, l in zip(rows["winner"], rows["loser"]):
        if w == l:
            continue
        p = 1 / (1 + math.exp(ratings[l] - ratings[w]))
        grad[w] += 1 - p
        grad[l] -= 1 - p
    for c, th in ratings.items():
        s = math.exp(th)
        g = grad[c] + (1 - s / (s + 1)) - s / (s + 1)
        assert abs(g) < 1e-6, c


def test_components_move_numbers_and_keep_every_player(spark, monkeypatch):
    moved = []

    def recorded(edges):
        moved.extend(edges.dtypes)
        return connected_components(edges)

    monkeypatch.setattr(M, "connected_components", recorded)
    rows = [("m1", 100, "b"), ("m1", 100, "~a"), ("m1", 200, "c"), ("m2", 100, "c"), ("m2", 100, "d"), ("m2", 100, None), ("m2", 100, "d")]
    parts = spark.createDataFrame(rows, "match_id string, team_id int, puuid string")
    found = sorted(map(tuple, M.player_teammate_components(parts).collect()))
    assert found == [("b", "b", 2), ("c", "c", 2), ("d", "c", 2), ("~a", "b", 2)]
    assert {kind for _, kind in moved} == {"bigint"}


def test_components_match_union_find(ctx):
    load, _ = ctx
    parts = load.participant_rows()
    got = {r["puuid"]: (r["component"], r["component_size"]) for r in M.player_teammate_components(parts).collect()}
    pdf = parts.where(F.col("puuid").isNotNull()).select("match_id", "team_id", "puuid").toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in pdf.groupby(["match_id", "team_id"]):
        ids = list(g["puuid"])
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for p in pdf["puuid"].unique():
        comps[find(p)].append(p)
    want = {p: (min(ps), len(ps)) for ps in comps.values() for p in ps}
    assert got == want


def _exact_quantile(values, q):
    v = sorted(values)
    k = max(1, math.ceil(q * len(v)))
    return v[k - 1]


def test_duration_quantiles_within_two_percent(ctx):
    _, t = ctx
    m = t["matches"].toPandas()
    for r in M.approx_duration_quantiles(t).collect():
        vals = m.loc[m["game_mode"] == r["game_mode"], "game_duration"].tolist()
        assert r["matches"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = _exact_quantile(vals, q)
            assert abs(r[col] - exact) <= 0.02 * abs(exact) + 1e-9


def test_distinct_players_within_two_percent(ctx):
    load, t = ctx
    parts = load.participant_rows().join(t["matches"], "match_id").toPandas()
    exact = parts.dropna(subset=["puuid"]).groupby("patch_id")["puuid"].nunique()
    for r in M.approx_distinct_players_by_patch(t, load.participant_rows()).collect():
        assert abs(r["players"] - exact.get(r["patch_id"], 0)) <= 0.02 * exact.get(r["patch_id"], 0)


def test_win_model_beats_constant(ctx):
    _, t = ctx
    split = "2026-03-01 00:00:00"
    pred = M.win_probability_model(t, split).toPandas()
    rows = t["player_info"].join(t["matches"], "match_id").where("game_mode = 'Ranked' AND win IS NOT NULL").toPandas()
    train = rows[rows["datetime"] < pd.Timestamp(split)]
    test = rows[rows["datetime"] >= pd.Timestamp(split)].merge(pred, on=["match_id", "username"])
    assert len(test) == (rows["datetime"] >= pd.Timestamp(split)).sum()
    base = train["win"].mean()
    y = test["win"].astype(float)

    def loss(p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    assert ((test["p_win"] >= 0) & (test["p_win"] <= 1)).all()
    assert loss(test["p_win"]) <= 1.002 * loss(np.full(len(y), base))


def test_win_model_learns_strong_champions(spark):
    """On made-up games whose results follow the teams' champions, and with players and a patch not seen before."""
    rng = np.random.default_rng(4)
    strength = rng.normal(0, 0.8, 30)
    games = []
    for i in range(3000):
        picks = rng.permutation(30)[:10]
        odds = strength[picks[:5]].sum() - strength[picks[5:]].sum()
        names = [f"c{c}" for c in picks]
        late = i >= 2400
        games.append((f"m{i}", f"{'new' if late else 'p'}{i % 40}", names[0], names[5], "TOP", None if i % 50 == 0 else bool(rng.random() < 1 / (1 + np.exp(-odds))),
                      "p2" if late else "p1", pd.Timestamp("2026-01-01") + pd.Timedelta(minutes=35 * i), *names))
    seats = [f"{side}_champ{i}" for side in ("friend", "enemy") for i in range(1, 6)]
    cols = ["match_id", "username", "player_champ", "opposing_champ", "lane_played", "win", "patch_id", "datetime", *seats]
    types = ["boolean" if c == "win" else "timestamp_ntz" if c == "datetime" else "string" for c in cols]
    rows = spark.createDataFrame([(*g[:7], g[7].to_pydatetime(), *g[8:]) for g in games], ", ".join(map(" ".join, zip(cols, types))))
    t = {
        "player_info": rows.select("match_id", "username", "player_champ", "opposing_champ", "lane_played", "win"),
        "matches": rows.select("match_id", "patch_id", "datetime", F.lit("Ranked").alias("game_mode")),
        "champs": rows.select("match_id", *seats),
    }
    split = str(games[2400][7])
    p = {r.match_id: r.p_win for r in M.win_probability_model(t, split).collect()}
    later = [g for g in games[2400:] if g[5] is not None]
    assert set(p) == {g[0] for g in later}
    base = np.mean([g[5] for g in games[:2400] if g[5] is not None])
    plain = -np.mean([np.log(base if g[5] else 1 - base) for g in later])
    assert -np.mean([np.log(p[g[0]] if g[5] else 1 - p[g[0]]) for g in later]) < 0.8 * plain


def test_play_sessions_match_scan(ctx):
    _, t = ctx
    got = sorted(tuple(r) for r in A.play_sessions(t).collect())
    want = []
    for user, g in _games(t).groupby("username"):
        latest, cur = None, None
        for dtm, dur, win in zip(g["datetime"], g["game_duration"], g["win"]):
            end = dtm + pd.Timedelta(seconds=dur)
            if latest is None or dtm > latest + pd.Timedelta(minutes=30):
                if cur:
                    want.append(cur)
                cur = [user, dtm, end, 0, 0]
            cur[2] = max(cur[2], end)
            cur[3] += 1
            cur[4] += int(win is True)
            latest = end if latest is None else max(latest, end)
        want.append(cur)
    want = sorted((u, s.to_pydatetime(), e.to_pydatetime(), n, w) for u, s, e, n, w in want)
    assert got == want


def test_item_pairs_match_enumeration(ctx):
    _, t = ctx
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in A.item_pair_cooccurrence(t, min_games=2).collect()}
    rows = t["player_info"].join(
        t["items"].withColumnRenamed("match_id", "m2"),
        (F.col("match_id") == F.col("m2")) & (F.col("player_champ") == F.col("champ_name")),
    ).toPandas()
    counts = defaultdict(lambda: [0, 0, 0])
    for _, r in rows.iterrows():
        s = sorted({r[f"item{i}"] for i in range(1, 7)} - {None, "Unknown"})
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                c = counts[(r["player_champ"], s[i], s[j])]
                c[0] += 1
                if r["win"] is not None:
                    c[1] += 1
                    c[2] += int(r["win"])
    want = {k: (v[0], v[2] / v[1] if v[1] else None) for k, v in counts.items() if v[0] >= 2}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1])


def test_cs_quantiles_within_two_percent(ctx):
    _, t = ctx
    pms = player_match_stats(t).toPandas()
    for r in M.approx_cs_per_min_percentiles(t).collect():
        vals = pms.loc[pms["player_champ"] == r["player_champ"], "cs_per_min"].tolist()
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            exact = _exact_quantile(vals, q)
            assert abs(r[col] - exact) <= 0.02 * abs(exact) + 1e-9


def _wcss(x, labels):
    return float(sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in np.unique(labels)))


def test_role_clusters_cost_near_best_of_restarts(ctx):
    load, t = ctx
    parts = load.participant_rows()
    feats = M.champion_features(t, parts).toPandas().sort_values("champion_name")
    got = M.champion_role_clusters(t, parts).toPandas().merge(feats, on="champion_name")
    cols = ["kills", "deaths", "assists", "gold", "cs", "damage"]
    x = got[cols].to_numpy()
    k = min(5, len(x))
    rng = np.random.default_rng(0)
    best = math.inf
    for _ in range(20):
        centers = x[rng.choice(len(x), k, replace=False)]
        for _ in range(100):
            labels = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
            new = np.array([x[labels == c].mean(axis=0) if (labels == c).any() else centers[c] for c in range(k)])
            if np.allclose(new, centers):
                break
            centers = new
        best = min(best, _wcss(x, labels))
    assert _wcss(x, got["cluster"].to_numpy()) <= 1.05 * best + 1e-9
    assert set(got["cluster"]) <= set(range(k))


def test_item_recommendations_shape(ctx):
    _, t = ctx
    recs = M.item_recommendations(t, top_n=5).toPandas()
    assert len(recs) > 0
    for champ, g in recs.groupby("player_champ"):
        assert list(sorted(g["rank"])) == list(range(1, len(g) + 1))
        assert len(g) <= 5
        assert g.sort_values("rank")["score"].is_monotonic_decreasing
    assert not recs["item"].isin(["Unknown"]).any()
