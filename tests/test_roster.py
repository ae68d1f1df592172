"""Roster: golden presence matching, names, paging and checks."""

import datetime as dt

import pytest

from feedmart.plans import roster as R
from feedmart.plans import presence as P

DAY1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DAY2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)

PEOPLE_SCHEMA = (
    "id long, url string, name string, status string, type string, in_space boolean, time_in_space string, "
    "eva_time string, age long, date_of_birth date, date_of_death date, nationality string, bio string, "
    "twitter string, instagram string, wiki string, agency string, profile_image string, "
    "profile_image_thumbnail string, flights_count long, landings_count long, spacewalks_count long, "
    "last_flight timestamp, first_flight timestamp, load_ts timestamp"
)


def person(pid, name, agency, in_space=False, **kw):
    row = dict.fromkeys(PEOPLE_SCHEMA_FIELDS)
    row.update(id=pid, name=name, agency=agency, in_space=in_space, load_ts=DAY2, status='{"id": 1, "name": "Active"}')
    row.update(kw)
    return tuple(row[f] for f in PEOPLE_SCHEMA_FIELDS)


PEOPLE_SCHEMA_FIELDS = [f.strip().split(" ")[0] for f in PEOPLE_SCHEMA.split(",")]


@pytest.fixture()
def golden(spark):
    people = spark.createDataFrame(
        [
            person(1, "Ada Vega", '{"name":"A"}'),
            person(2, "Bo Lind", '{"name":"A"}', True),
            person(3, "Cy Moss", '{"name":"B"}'),
            person(4, "Di Park", '{"id":4}', True),
            person(5, "José Rey", '{"name":"B"}', True),
            person(6, None, '{"name":"B"}'),
            person(7, "Ada Vega", None),
        ],
        PEOPLE_SCHEMA,
    )
    presence = spark.createDataFrame(
        [
            ("  ADA VEGA ", "Alpha", DAY2),
            ("ada vega", "Old", DAY1),
            ("Cy Moss", None, DAY2),
            ("Di Park", "Beta", DAY2),
            ("di park", "Alpha", DAY2),
            ("Jose Rey", "Alpha", DAY2),
            (None, "Alpha", DAY2),
        ],
        "name string, craft string, load_ts timestamp",
    )
    return people, presence


def test_golden_stage_roster(golden):
    people, presence = golden
    got = {r["ID"]: r for r in R.stage_roster(people, presence).collect()}
    expected = {
        1: (True, "Alpha"),
        2: (False, None),
        3: (True, None),
        4: (True, "Alpha"),
        5: (False, None),
        6: (False, None),
        7: (True, "Alpha"),
    }
    assert {k: (v["IS_IN_SPACE"], v["CURRENT_CRAFT"]) for k, v in got.items()} == expected
    assert got[1]["AGENCY"] == "A" and got[4]["AGENCY"] is None and got[1]["STATUS"] == "Active"


def test_golden_roster_mart(golden):
    people, presence = golden
    ids = sorted(r["ASTRONAUT_ID"] for r in R.roster(R.stage_roster(people, presence)).collect())
    assert ids == [1, 2, 3, 5]


def test_match_key_is_exact_after_trim_and_lower(spark):
    # Made-up names for the test: no-break space, dotted capital I and accents.
    people = spark.createDataFrame(
        [person(1, " Ola Sun", '{"name":"A"}'), person(2, "İris Tal", '{"name":"A"}'), person(3, "Éva Lu", '{"name":"A"}')],
        PEOPLE_SCHEMA,
    )
    presence = spark.createDataFrame(
        [("Ola Sun", "X", DAY1), ("i̇ris tal", "Y", DAY1), ("Eva Lu", "Z", DAY1)],
        "name string, craft string, load_ts timestamp",
    )
    got = {r["ID"]: r["IS_IN_SPACE"] for r in R.stage_roster(people, presence).collect()}
    assert got == {1: False, 2: True, 3: False}
    near = {(r["name_key"], r["people_id"]) for r in R.near_miss_name_matches(people, presence).collect()}
    assert near == {("ola sun", 1), ("eva lu", 3)}


def test_paging_and_summary(spark):
    rows = [(i, f"P{i}", None, "A", None, i % 2 == 0, None, None, None, None, None, DAY1) for i in range(25)]
    mart = spark.createDataFrame(
        rows,
        "ASTRONAUT_ID long, NAME string, STATUS string, AGENCY string, NATIONALITY string, IS_IN_SPACE boolean, "
        "CURRENT_CRAFT string, AGE long, BIO string, PROFILE_IMAGE string, WIKIPEDIA_URL string, LOAD_TS timestamp",
    )
    assert [R.roster_page(mart, True, p).count() for p in range(4)] == [12, 12, 1, 0]
    assert R.roster_page(mart).count() == 13
    for n, pages in [(0, 0), (12, 1), (13, 2), (25, 3)]:
        assert R.roster_summary(mart.limit(n)).first()["pages"] == pages


def test_cards_fallbacks(spark):
    mart = spark.createDataFrame(
        [
            (1, "A", "S", "X", "N", True, "Alpha", 1, "", None, "", DAY1),
            (2, "B", "S", "X", "N", True, "", 1, "bio", "", "w", DAY1),
            (3, "C", "S", "X", "N", False, "Beta", 1, "bio", "x/nasa-logo.svg", "w", DAY1),
            (4, "D", "S", "X", "N", False, None, 1, "bio", "x/a.png", "w", DAY1),
        ],
        "ASTRONAUT_ID long, NAME string, STATUS string, AGENCY string, NATIONALITY string, IS_IN_SPACE boolean, "
        "CURRENT_CRAFT string, AGE long, BIO string, PROFILE_IMAGE string, WIKIPEDIA_URL string, LOAD_TS timestamp",
    )
    cards = {r["ASTRONAUT_ID"]: r for r in R.roster_cards(mart).collect()}
    fallback = "https://upload.wikimedia.org/wikipedia/commons/e/e5/NASA_logo.svg"
    assert [cards[i]["IMAGE_URL"] for i in (1, 2, 3, 4)] == [fallback, fallback, fallback, "x/a.png"]
    assert [cards[i]["CRAFT_LABEL"] for i in (1, 2, 3, 4)] == ["Alpha", None, None, None]
    assert cards[1]["WIKI_LINK"] is None and cards[1]["BIO_TEXT"] is None


def test_presence_reports(spark):
    presence = spark.createDataFrame(
        [("A", "X", DAY1), ("B", "X", DAY1), ("a ", "Y", DAY2), ("C", None, DAY2), (None, "Z", DAY2)],
        "name string, craft string, load_ts timestamp",
    )
    crews = {r["craft"]: r["crew"] for r in P.craft_crew_counts(presence).collect()}
    assert crews == {"Y": 1, None: 1, "Z": 0}
    changes = {(r["name_key"], r["change"]) for r in P.crew_changes(presence).collect()}
    assert changes == {("c", "arrival"), ("b", "departure")}
    stints = {(r["name_key"], r["loads"]) for r in P.presence_stints(presence).collect()}
    assert stints == {("a", 2), ("b", 1), ("c", 1)}


def test_quality_report(golden):
    people, _ = golden
    report = {r["check_name"]: r["failing_rows"] for r in R.people_quality_report(people).collect()}
    assert report == {
        "repeated_id": 0,
        "null_name": 1,
        "agency_without_name": 2,
        "shared_name": 2,
        "death_before_birth": 0,
    }
