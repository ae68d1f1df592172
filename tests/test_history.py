"""Histories against plain Python over made-up responses, and streams that correct themselves."""

import datetime as dt
import json
import random
from feedmart.plans.feeds import feeds_from_specs, load_feed, load_reports
from feedmart.plans.history import people_history
from feedmart.plans.presence import crew_changes
from tests.test_sinks import SPEC_SCHEMA, SPECS

T0 = dt.datetime(2024, 1, 1)
PAYLOADS = "fetch_id long, page_no int, feed string, status int, body string, fetched_at timestamp"


def test_people_history_equals_brute_force(spark):
    rng = random.Random(2)
    rows, seen = [], {}
    fetches = [(i, T0 + dt.timedelta(days=rng.randint(0, 9))) for i in range(12)]
    for fetch, at in sorted(fetches, key=lambda f: (f[1], f[0])):
        for page in range(1, 4):
            people = [
                {"id": rng.choice([1, 2, 3, 4, None]), "name": rng.choice(["A", "a"]), "age": rng.choice([40, None]),
                 "status": rng.choice([{"name": "Active", "id": rng.randint(0, 5)}, None]), "twitter": str(rng.random())}
                for _ in range(rng.randint(0, 3))
            ]
            rows += [(fetch, page, "people", 200, json.dumps({"next": "x" if page < 3 else None, "results": people}), at)] * rng.choice([1, 2])
            for p in people:
                if p["id"]:
                    seen.setdefault(p["id"], {})[at, fetch] = (p["name"], (p["status"] or {}).get("name"), p["age"])
    expected = []
    for person, versions in seen.items():
        runs = []
        for (at, fetch), value in versions.items():
            if not runs or runs[-1][2] != value:
                runs.append((at, fetch, value))
        for run, after in zip(runs, [*runs[1:], (None,)]):
            expected.append((person, run[1], *run[2], run[0], after[0]))
    found = people_history(spark.createDataFrame(rows, PAYLOADS)).select("ID", "first_fetch_id", "NAME", "STATUS", "AGE", "valid_from", "valid_to")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def batches(df, tmp_path, parts):
    """The rows as so many files, one a batch."""
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        yield f"{tmp_path}/in/{i}"


def test_loads_are_reported(spark, warehouse):
    assert load_reports(warehouse).count() == 0
    feeds = {f.name: f for f in feeds_from_specs(spark.createDataFrame(SPECS, SPEC_SCHEMA))}
    page = '{"next": "x", "results": [{"id": 1, "name": "A"}]}'
    landed = spark.createDataFrame([(7, 1, "people", 200, page, T0), (7, 2, "people", 429, "{}", T0)], PAYLOADS)
    load_feed(spark, warehouse, feeds["people"], landed)
    load_feed(spark, warehouse, feeds["media"], landed)
    found = {r["feed"]: (r["action"], r["rows_written"], r["complete"]) for r in load_reports(warehouse).collect()}
    assert found == {"people": ("replaced", 1, False), "media": ("unchanged", 0, True)}
    assert load_reports(warehouse).where("loaded_at is null").count() == 0
