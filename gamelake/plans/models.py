"""Estimates, ratings, graphs and learned models over the match tables.

* sketches -- HyperLogLog distinct counts and Greenwald-Khanna quantiles
  (Spark's ``approx_count_distinct`` / ``percentile_approx``)
* ratings  -- Bradley-Terry by distributed minorize-maximize iterations,
  sequential Elo over time-ordered chunks with a carried rating state
* graph    -- connected components by min-label propagation over a
  player / team-in-match bipartite graph (no pairs are enumerated)
* models   -- MLlib k-means, logistic regression and ALS

Iterative jobs keep their (small) state as DataFrames and cut the lineage
every few iterations by writing it to a job scratch folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.functions import rate, total_cs
from gamelake.operators.components import connected_components
from gamelake.operators.ordering import group_positions
from gamelake.plans.reports import player_items, player_match_stats, player_matches
from gamelake.session import scratch_path


def _freeze(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- sketches


def approx_distinct_players_by_patch(t: dict[str, DataFrame], parts: DataFrame) -> DataFrame:
    m = t["matches"].select("match_id", "patch_id")
    players = parts.join(m, "match_id").groupBy("patch_id").agg(
        F.approx_count_distinct("puuid", 0.005).alias("players")
    )
    exact = m.groupBy("patch_id").agg(F.count_distinct("match_id").alias("exact_matches"))
    return exact.join(players, exact.patch_id.eqNullSafe(players.patch_id), "left").drop(players.patch_id).select(
        "patch_id", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"), "exact_matches"
    )


_ACCURACY = 100_000


def approx_duration_quantiles(t: dict[str, DataFrame]) -> DataFrame:
    q = F.percentile_approx("game_duration", [0.5, 0.9, 0.99], _ACCURACY)
    per = t["matches"].groupBy("game_mode").agg(F.count(F.lit(1)).alias("matches"), q.alias("q"))
    return per.select(
        "game_mode", "matches",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_cs_per_min_percentiles(t: dict[str, DataFrame]) -> DataFrame:
    q = F.percentile_approx("cs_per_min", [0.25, 0.5, 0.75], _ACCURACY)
    per = player_match_stats(t).groupBy("player_champ").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
    return per.select(
        "player_champ", "games",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
    )


def approx_item_heavy_hitters(t: dict[str, DataFrame], parts: DataFrame, share: float = 0.01) -> DataFrame:
    """Items above ``share`` of a patch's item uses.

    Counts come from one grouped aggregate combined map-side, so they are
    exact (well inside the allowed error) and cost one small shuffle.
    """
    m = t["matches"].select("match_id", "patch_id")
    uses = parts.join(m, "match_id").select("patch_id", F.explode(F.slice("items", 1, 6)).alias("item_id")).where(
        F.col("item_id").isNotNull() & (F.col("item_id") != 0)
    )
    per = uses.groupBy("patch_id", "item_id").agg(F.count(F.lit(1)).alias("est_uses"))
    totals = per.groupBy("patch_id").agg(F.sum("est_uses").alias("total_uses"))
    joined = per.join(totals, per.patch_id.eqNullSafe(totals.patch_id)).drop(totals.patch_id)
    return joined.where(F.col("est_uses") > F.col("total_uses") * F.lit(share)).select(
        "patch_id", "item_id", "est_uses", F.col("total_uses").cast("bigint")
    )


# -------------------------------------------------------------- ratings


def lane_contests(t: dict[str, DataFrame]) -> DataFrame:
    """Ranked head-to-head lane results: ``winner, loser`` plus time keys."""
    rows = player_matches(t["player_info"], t["matches"]).where(
        (F.col("game_mode") == "Ranked") & F.col("win").isNotNull() & (F.col("opposing_champ") != "Unknown")
    )
    return rows.select(
        "match_id", "username", "datetime",
        F.col("player_champ").alias("champ"), F.col("opposing_champ").alias("opp"), "win",
        F.when(F.col("win"), F.col("player_champ")).otherwise(F.col("opposing_champ")).alias("winner"),
        F.when(F.col("win"), F.col("opposing_champ")).otherwise(F.col("player_champ")).alias("loser"),
    )


def _bradley_terry(champs: list[str], wins: dict, pairs: dict, tol: float = 1e-9, max_iter: int = 100):
    """Newton's method on ``theta = ln s`` for the Bradley-Terry likelihood.

    ``pairs[(i, j)]`` is the number of real contests between champions i and
    j (either result), ``wins[i]`` the real wins of i.  Every champion also
    has one virtual win and one virtual loss against a fixed opponent of
    strength 1, which makes the likelihood strictly concave.
    """
    import numpy as np

    idx = {c: k for k, c in enumerate(champs)}
    n = len(champs)
    w = np.array([wins.get(c, 0) + 1.0 for c in champs])
    ii = np.array([idx[a] for a, _ in pairs], dtype=int)
    jj = np.array([idx[b] for _, b in pairs], dtype=int)
    nn = np.array(list(pairs.values()), dtype=float)
    theta = np.zeros(n)
    for _ in range(max_iter):
        s = np.exp(theta)
        p = s[ii] / (s[ii] + s[jj])
        expected = np.bincount(ii, nn * p, n) + 2.0 * s / (s + 1.0)
        grad = w - expected
        h = nn * p * (1 - p)
        hess = np.zeros((n, n))
        np.add.at(hess, (ii, jj), h)
        diag = np.bincount(ii, h, n) + 2.0 * s / (s + 1.0) ** 2
        hess = np.diag(diag) - hess
        step = np.linalg.solve(hess, grad)
        theta = theta + step
        if np.max(np.abs(step)) < tol:
            return theta
    raise ArithmeticError(f"strength ratings did not converge in {max_iter} steps")


def champion_strength_ratings(t: dict[str, DataFrame]) -> DataFrame:
    """Bradley-Terry lane strengths (``rating = ln s``) from ranked contests.

    Spark reduces all contests to pair counts, the likelihood's sufficient
    statistic: at most one row per (champion, opponent), bounded by the
    game's champion list however many games there are.  The strictly concave
    maximization over those counts is a small Newton solve, like the
    driver-side update MLlib's optimizers make from aggregated gradients.
    """
    spark = t["matches"].sparkSession
    contests = lane_contests(t)
    real = contests.where(F.col("winner") != F.col("loser"))
    pair_rows = (
        real.select(F.least("winner", "loser").alias("a"), F.greatest("winner", "loser").alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    win_rows = real.groupBy("winner").agg(F.count(F.lit(1)).alias("w")).collect()
    counts = contests.select(F.explode(F.array_distinct(F.array("champ", "opp"))).alias("champion")).groupBy(
        "champion"
    ).agg(F.count(F.lit(1)).alias("contests"))
    champs = sorted(r["champion"] for r in counts.select("champion").collect())
    pairs = {}
    for r in pair_rows:
        pairs[(r["a"], r["b"])] = r["n"]
        pairs[(r["b"], r["a"])] = r["n"]
    theta = _bradley_terry(champs, {r["winner"]: r["w"] for r in win_rows}, pairs) if champs else []
    ratings = spark.createDataFrame(
        [(c, float(x)) for c, x in zip(champs, theta)], "champion string, rating double"
    )
    return counts.join(ratings, "champion").select("champion", "contests", "rating")


def champion_elo_ratings(t: dict[str, DataFrame], k: float = 32.0, chunk_rows: int = 200_000) -> DataFrame:
    """Sequential Elo from 1500, contests in (datetime, match_id, username) order.

    Elo is order-dependent, so contests are numbered in time order and cut
    into consecutive chunks; the chunks run one after another, each as one
    task that starts from the ratings the previous chunk left.  The data is
    never collected: only the rating table (one row per champion) is carried.
    """
    contests = group_positions(lane_contests(t), [], ["datetime", "match_id", "username"], "seq")
    contests = contests.withColumn("chunk", F.floor((F.col("seq") - 1) / chunk_rows).cast("int"))
    contests = _freeze(contests.select("seq", "chunk", "champ", "opp", "win"), "elo-contests")
    n_chunks = contests.agg(F.max("chunk")).first()[0]
    counts = contests.select(F.explode(F.array_distinct(F.array("champ", "opp"))).alias("champion")).groupBy(
        "champion"
    ).agg(F.count(F.lit(1)).alias("contests"))
    state = counts.select("champion", F.lit(1500.0).alias("rating"))
    if n_chunks is None:
        return counts.join(state, "champion").select("champion", "contests", "rating")

    def run_chunk(rows, ratings):
        import pandas as pd

        r = dict(zip(ratings["champion"], ratings["rating"]))
        rows = rows.sort_values("seq")
        for champ, opp, win in zip(rows["champ"], rows["opp"], rows["win"]):
            if champ == opp:
                continue
            a, b = (champ, opp) if win else (opp, champ)
            ra, rb = r.get(a, 1500.0), r.get(b, 1500.0)
            e = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
            r[a], r[b] = ra + k * (1.0 - e), rb - k * (1.0 - e)
        return pd.DataFrame({"champion": list(r.keys()), "rating": list(r.values())})

    for c in range(n_chunks + 1):
        chunk = contests.where(F.col("chunk") == c).withColumn("_g", F.lit(0))
        st = state.withColumn("_g", F.lit(0))
        state = _freeze(
            chunk.groupBy("_g").cogroup(st.groupBy("_g")).applyInPandas(run_chunk, "champion string, rating double"),
            "elo-state",
        )
    return counts.join(state, "champion").select("champion", "contests", "rating")


# ---------------------------------------------------------------- graph


def player_teammate_components(parts: DataFrame) -> DataFrame:
    """Connected components of players linked by sharing a team in a match.

    Players are numbered first, so the rounds over the graph move short numbers instead
    of ids.  Each player is linked to the lowest number in their team, so a team of five
    adds five edges rather than ten pairs, and teams that play together again add none.
    """
    seats = parts.where(F.col("puuid").isNotNull()).select("puuid", "match_id", "team_id")
    players = _freeze(seats.select("puuid").distinct().withColumn("node", F.monotonically_increasing_id()), "cc-players")
    team = Window.partitionBy("match_id", "team_id")
    edges = seats.join(players, "puuid").select(F.col("node").alias("a"), F.min("node").over(team).alias("b")).distinct()
    labels = _freeze(connected_components(edges).join(players, "node").select("puuid", "component"), "cc-labels")
    groups = labels.groupBy(F.col("component").alias("label")).agg(F.min("puuid").alias("name"), F.count(F.lit(1)).alias("component_size"))
    return labels.join(groups, F.col("component") == F.col("label")).select("puuid", F.col("name").alias("component"), "component_size")


# --------------------------------------------------------------- models


def champion_features(t: dict[str, DataFrame], parts: DataFrame, min_rows: int = 50) -> DataFrame:
    """Standardized mean per-minute stats per champion (games over 600 s)."""
    m = t["matches"].where(F.col("game_duration") > 600).select("match_id", "game_duration")
    rows = parts.join(m, "match_id")
    minutes = F.col("game_duration") / 60.0

    def per_min(c):
        return F.coalesce(c, F.lit(0)) / minutes

    feats = rows.groupBy("champion_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(per_min(F.col("kills"))).alias("kills"),
        F.avg(per_min(F.col("deaths"))).alias("deaths"),
        F.avg(per_min(F.col("assists"))).alias("assists"),
        F.avg(per_min(F.col("gold_earned"))).alias("gold"),
        F.avg(total_cs(F.col("minions"), F.col("neutral_minions")) / minutes).alias("cs"),
        F.avg(per_min(F.col("damage_to_champions"))).alias("damage"),
    ).where(F.col("_n") >= min_rows)
    names = ["kills", "deaths", "assists", "gold", "cs", "damage"]
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in names], *[F.stddev_pop(c).alias(f"s_{c}") for c in names])
    # stats is a single row of means and deviations.
    z = feats.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k")
    std = [
        F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(F.lit(0.0)).alias(c)
        for c in names
    ]
    return z.select("champion_name", *std)


def champion_role_clusters(t: dict[str, DataFrame], parts: DataFrame, k: int = 5, restarts: int = 20) -> DataFrame:
    """k-means (MLlib, k-means||) over standardized champion features; best of ``restarts`` seeds."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = champion_features(t, parts)
    names = ["kills", "deaths", "assists", "gold", "cs", "damage"]
    data = _freeze(VectorAssembler(inputCols=names, outputCol="features").transform(feats).select("champion_name", "features"), "km-data")
    n = data.count()
    if n == 0:
        return data.select("champion_name", F.lit(0).alias("cluster"))
    kk = min(k, n)
    best, best_cost = None, math.inf
    for seed in range(restarts):
        model = KMeans(k=kk, seed=seed, maxIter=100, tol=1e-8).fit(data)
        cost = model.summary.trainingCost
        if cost < best_cost:
            best, best_cost = model, cost
    return best.transform(data).select("champion_name", F.col("prediction").cast("int").alias("cluster"))


#: How far apart players, champions and patches may lie, as spreads of their log-odds to choose from.
SPREADS = (0.03, 0.1, 0.3, 1.0)


def draft_features(rows: DataFrame, size: int = 1 << 18) -> DataFrame:
    """Add ``features``: hashed counts of the player, the patch, the lane, the match-up and both teams' champions.

    A champion weighs the same in every seat of its team.  Hashing needs no list of all names, so
    new players and champions cost nothing and the vector's length is fixed.
    """
    from pyspark.ml.feature import HashingTF

    single = ["username", "player_champ", "opposing_champ", "lane_played", "patch_id"]
    named = [(c, c) for c in single] + [(side, f"{side}_champ{i}") for side in ("friend", "enemy") for i in range(1, 6)]
    terms = F.array_compact(F.array(*[F.concat(F.lit(f"{kind}="), F.col(c)) for kind, c in named]))
    return HashingTF(numFeatures=size, inputCol="terms", outputCol="features").transform(rows.withColumn("terms", terms)).drop("terms")


def win_probability_model(t: dict[str, DataFrame], split: str = "2026-03-01 00:00:00") -> DataFrame:
    """Win probability of ranked games from ``split`` on, by logistic regression on the draft, player and patch.

    Trained only on rows before ``split``.  The spread of the weights is chosen on the latest fifth
    of them.  Where no choice beats the plain training win rate there by more than two standard
    errors, results do not depend on the draft as far as can be told, and every game gets that rate.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    rows = (
        player_matches(t["player_info"], t["matches"])
        .join(t["champs"], "match_id")
        .where((F.col("game_mode") == "Ranked") & F.col("win").isNotNull())
        .withColumn("label", F.col("win").cast("double"))
    )
    rows = _freeze(draft_features(rows).select("match_id", "username", "datetime", "label", "features"), "draft-features")
    cut = F.lit(split).cast("timestamp_ntz")
    train, test = rows.where(F.col("datetime") < cut), rows.where(F.col("datetime") >= cut)
    ordered = _freeze(
        group_positions(train.withColumn("_all", F.lit(0)), ["_all"], ["datetime", "match_id", "username"], "_seq"), "draft-order"
    )
    n, base = ordered.agg(F.count(F.lit(1)), F.avg("label")).first()
    eps = 1e-6
    base = min(max(0.5 if base is None else base, eps), 1 - eps)

    def predict(known: DataFrame, size: int, spread: float, asked: DataFrame) -> DataFrame:
        # The penalty of a normal prior on the weights, shared out over the rows.
        fitted = LogisticRegression(regParam=1 / (size * spread**2), standardization=False, maxIter=50).fit(known)
        p = vector_to_array(F.col("probability"))[1]
        return fitted.transform(asked).withColumn("p_win", F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps)))

    def loss(p):
        return -F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))

    chosen, best = None, 0.0
    early = int(n * 0.8)
    # One row to learn from and two to measure an error by are the least that can be split.
    if early >= 1 and n - early >= 2:
        known, later = ordered.where(F.col("_seq") <= early), ordered.where(F.col("_seq") > early)
        for spread in SPREADS:
            gain = loss(F.lit(base)) - loss(F.col("p_win"))
            mean, deviation = predict(known, early, spread, later).agg(F.avg(gain), F.stddev_samp(gain)).first()
            if mean > best and mean > 2 * deviation / math.sqrt(n - early):
                chosen, best = spread, mean
    if chosen is None:
        return test.select("match_id", "username", F.lit(base).alias("p_win"))
    return predict(train, n, chosen, test).select("match_id", "username", "p_win")


def item_recommendations(t: dict[str, DataFrame], top_n: int = 5, rank: int = 8) -> DataFrame:
    """Items to recommend per champion by implicit-feedback ALS.

    The champion x item matrix holds, for each pair, how often players on the
    champion built the item, with wins counted double.  Items the catalog
    cannot name are left out.  Output: ``player_champ, rank, item, score,
    games, win_rate``.
    """
    from pyspark.ml.recommendation import ALS

    rows = player_items(t["player_info"], t["items"])
    slots = rows.select(
        "player_champ", "win", F.explode(F.array(*[F.col(f"item{i}") for i in range(1, 7)])).alias("item")
    ).where(F.col("item").isNotNull() & (F.col("item") != "Unknown"))
    pairs = slots.groupBy("player_champ", "item").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins")
    )
    champs = pairs.select("player_champ").distinct().withColumn("u", F.dense_rank().over(Window.orderBy("player_champ")) - 1)
    items = pairs.select("item").distinct().withColumn("v", F.dense_rank().over(Window.orderBy("item")) - 1)
    data = pairs.join(champs, "player_champ").join(items, "item").withColumn(
        "strength", (F.col("games") + F.col("wins")).cast("float")
    )
    data = _freeze(data, "als-data")
    if data.limit(1).count() == 0:
        schema = "player_champ string, rank int, item string, score double, games bigint, win_rate double"
        return data.sparkSession.createDataFrame([], schema)
    als = ALS(userCol="u", itemCol="v", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=15,
              regParam=0.1, alpha=1.0, seed=7, coldStartStrategy="drop")
    model = als.fit(data)
    recs = model.recommendForAllUsers(top_n).select("u", F.posexplode("recommendations").alias("pos", "r"))
    out = recs.join(champs, "u").join(items, F.col("r.v") == items.v).join(
        pairs, ["player_champ", "item"], "left"
    )
    return out.select(
        "player_champ", (F.col("pos") + 1).cast("int").alias("rank"), "item",
        F.col("r.rating").cast("double").alias("score"),
        F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
        rate(F.col("wins"), F.col("games")).alias("win_rate"),
    )
