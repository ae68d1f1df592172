"""Approximate reports within their stated bounds, and loose name matches by brute force."""

import math
import re
import unicodedata

import pandas as pd
import pytest

from feedmart import runs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def _rank_ok(values, picked, q):
    """``picked`` is a value whose rank among sorted ``values`` is within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_speed_quantiles_within_rank_bound(spark, folder):
    legs = runs.track_metrics(spark, folder).toPandas()
    got = runs.approx_speed_quantiles(spark, folder).toPandas()
    assert len(got) == legs["track_id"].nunique()
    for row in got.itertuples():
        speeds = legs.loc[legs["track_id"] == row.track_id, "SPEED_KPH"].tolist()
        assert row.legs == len(speeds)
        for q, v in ((0.5, row.p50_kph), (0.95, row.p95_kph), (0.99, row.p99_kph)):
            assert _rank_ok(speeds, v, q), (row.track_id, q)


def test_latency_quantiles(spark, folder):
    fixes = spark.read.parquet(f"{folder}/position_fixes.parquet").toPandas().dropna(subset=["api_timestamp"])
    fixes["lat"] = (fixes["load_ts"] - fixes["api_timestamp"]).dt.total_seconds()
    fixes["day"] = fixes["load_ts"].dt.tz_localize(None).dt.date if fixes["load_ts"].dt.tz is not None else fixes["load_ts"].dt.date
    got = runs.approx_load_latency_quantiles(spark, folder).toPandas()
    assert len(got) == fixes["day"].nunique()
    for row in got.itertuples():
        day = fixes.loc[fixes["day"] == row.day, "lat"].tolist()
        assert row.row_count == len(day)
        assert row.max_s == pytest.approx(max(day))
        assert _rank_ok(day, row.p50_s, 0.5) and _rank_ok(day, row.p99_s, 0.99)


def test_distinct_tracks_within_five_percent(spark, folder):
    fixes = spark.read.parquet(f"{folder}/position_fixes.parquet").toPandas()
    fixes["day"] = fixes["load_ts"].dt.date
    exact = fixes.groupby("day").agg(fixes=("fix_id", "size"), tracks=("track_id", "nunique"))
    got = runs.approx_daily_distinct_tracks(spark, folder).toPandas().set_index("day")
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        assert got.loc[day, "fixes"] == row["fixes"]
        assert abs(got.loc[day, "tracks"] - row["tracks"]) <= 0.05 * row["tracks"]


def _loose(text):
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(c for c in decomposed if not unicodedata.combining(c))
    return re.sub(r"\s+", " ", stripped).strip(" ").lower()


def test_near_miss_matches_brute_force(spark, folder):
    people = spark.read.parquet(f"{folder}/people.parquet").toPandas()
    unmatched = runs.unmatched_presence_names(spark, folder).toPandas()
    named = people.dropna(subset=["name"]).drop_duplicates("id")
    expected = set()
    for key in unmatched["name_key"]:
        for pid, name in zip(named["id"], named["name"]):
            if _loose(key) == _loose(name):
                expected.add((key, int(pid), name, _loose(key)))
    got = {
        (r.name_key, int(r.people_id), r.people_name, r.loose_key)
        for r in runs.near_miss_name_matches(spark, folder).toPandas().itertuples()
    }
    assert got == expected


def test_unmatched_names_are_not_in_roster(spark, folder):
    people = spark.read.parquet(f"{folder}/people.parquet").toPandas().dropna(subset=["name"])
    keys = {n.strip(" ").lower() for n in people["name"]}
    unmatched = runs.unmatched_presence_names(spark, folder).toPandas()
    assert not (set(unmatched["name_key"]) & keys)
    assert isinstance(unmatched, pd.DataFrame)
