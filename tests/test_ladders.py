"""Held-out ladders checked against a brute-force fit and score in pandas.

The ladders run their own split; the split is a pure function of the rows
and the seed, so the test draws it again, fits the sequential model row by
row in pandas on the train split and scores the other splits.
"""

import math

import numpy as np
import pandas as pd
import pytest

from table_helpers import rows_of

# (name, key, groups need more than this many rows)
EFFECTS = [
    ("item", "item_id", 0),
    ("user", "user_id", 3),
    ("year", "year", 0),
    ("title_spaces", "title_spaces", 0),
    ("genre_seps", "genre_seps", 0),
    ("title_len", "title_len", 0),
    ("genres", "genres", 0),
]
NULL_KEY = "<null>"


def _keys(s: pd.Series) -> pd.Series:
    return s.astype(object).where(s.notna(), NULL_KEY).astype(str)


def brute_fit(train: pd.DataFrame, missing: str):
    mu = train["rating"].mean()
    t = train.copy()
    t["res"] = t["rating"] - mu
    tables = {}
    for name, key, more_than in EFFECTS:
        t["k"] = _keys(t[key])
        g = t.groupby("k")["res"].agg(["sum", "count", lambda r: r.isna().sum()])
        g.columns = ["s", "n", "nulls"]
        g = g[g["n"] > more_than]
        if missing == "zero":
            eff = g["s"] / g["n"]
        else:
            eff = (g["s"] / g["n"]).where(g["nulls"] == 0)
        tables[name] = eff
        looked_up = t["k"].map(eff)
        t["res"] = t["res"] - (looked_up.fillna(0.0) if missing == "zero" else looked_up)
    return mu, tables


def finalize(raw: pd.Series) -> pd.Series:
    p = raw.where(~(raw > 5), 5.0).where(~(raw < 0.5), 0.5)
    p = p.where(~((p > 4.75) & (p < 4.95)), 4.75)
    return p.where(~((p > 0.55) & (p < 0.75)), 0.75)


def brute_metrics(rows: pd.DataFrame, mu: float, tables, missing: str) -> dict:
    v = {name: _keys(rows[key]).map(tables[name]) for name, key, _ in EFFECTS}
    names = [name for name, _, _ in EFFECTS]
    gate = rows["genres"].map(lambda g: None if g is None or (isinstance(g, float) and np.isnan(g)) else "|" in g)
    preds = {"m0": pd.Series(mu, index=rows.index)}
    for k in range(1, 7):
        guarded = missing == "zero" or k == 2
        total = pd.Series(mu, index=rows.index)
        for name in names[:k]:
            total = total + (v[name].fillna(0.0) if guarded else v[name])
        preds[f"m{k}"] = total
    raw = pd.Series(mu, index=rows.index)
    for name in names[:6]:
        raw = raw + v[name].fillna(0.0)
    last = v["genres"].fillna(0.0)
    on_null = 0.0 if missing == "zero" else np.nan
    multi = gate.map(lambda g: g is True).to_numpy(dtype=bool)
    raw = raw + np.where(gate.isna().to_numpy(), on_null, np.where(multi, last, 0.0))
    preds["final"] = finalize(raw)
    out = {}
    for metric, pred in preds.items():
        err = (rows["rating"] - pred) ** 2
        out[metric] = None if err.isna().any() or len(err) == 0 else math.sqrt(err.mean())
    return out


def _expected(split: pd.DataFrame, plan, missing: str) -> list[tuple]:
    mu, tables = brute_fit(split[split["split"] == "train"], missing)
    by_split = {s: brute_metrics(split[split["split"] == s], mu, tables, missing) for s in ("train", "test", "validation")}
    methods = ["mean", "+item", "+user", "+year", "+title_spaces", "+genre_seps", "+title_len", "final", "final"]
    return [(i, methods[i - 1], s, by_split[s][m]) for i, (m, s) in enumerate(plan, start=1)]


def _assert_ladder(got: list[tuple], want: list[tuple]):
    assert len(got) == len(want)
    for g, w in zip(sorted(got), want):
        assert g[:3] == w[:3]
        if w[3] is None:
            assert g[3] is None, (g, w)
        else:
            assert g[3] is not None and math.isclose(g[3], w[3], rel_tol=1e-9, abs_tol=1e-12), (g, w)


def test_fit_with_a_hot_user_and_item_matches_brute_force_without_broadcasts(spark, scratch, monkeypatch):
    from reelfit.operators import relational
    from reelfit.operators.effects import fit_effects

    # Made-up ratings: user 1 rates item 1 in a third of all rows (distinct
    # times), next to many small users; one title lacks a year-like suffix.
    hot = [(1, 1, 0.5 + (i % 10) * 0.5, i, "Hot One (1995)", "Drama|War") for i in range(1500)]
    rest = [
        (2 + i % 400, 2 + i % 90, 0.5 + (i * 7 % 10) * 0.5, 10_000 + i,
         f"Film {i % 90} (19{60 + i % 40})" if i % 90 else "Short", "Comedy" if i % 3 else None)
        for i in range(3000)
    ]
    schema = "user_id long, item_id long, rating double, ts long, title string, genres string"
    rows = spark.createDataFrame(hot + rest, schema).repartition(8)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        model = fit_effects(rows, f"{scratch}/model")
        got = {name: dict(rows_of(model.tables[name].select(key, "effect"))) for name, key, _ in EFFECTS}
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    frame = rows.toPandas()
    frame["title_len"] = frame["title"].str.len()
    frame["title_spaces"] = frame["title"].str.count(" ")
    frame["genre_seps"] = frame["genres"].str.count("[|]").astype("Int64")
    frame["year"] = frame["title"].map(lambda t: t[-5:-1] if len(t) >= 5 else t[: max(len(t) - 1, 0)])
    mu, tables = brute_fit(frame, "zero")
    assert math.isclose(model.mu, mu, rel_tol=1e-12)
    for name, key, _ in EFFECTS:
        want = tables[name]
        have = {("<null>" if k is None else str(k)): v for k, v in got[name].items()}
        want = {str(k): v for k, v in want.items()}
        assert set(have) == set(want), name
        for k, v in want.items():
            assert math.isclose(have[k], v, rel_tol=1e-9, abs_tol=1e-12), (name, k)
