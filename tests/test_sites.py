"""Sites, visitors, contacts and tickets on a few made-up events whose results are worked out by hand."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from badgeworks.operators import incidents, sites
from badgeworks.operators.clean import canonical_events
from badgeworks.tables import RAW_EVENT_SCHEMA

# Monday 5 February 2024: id, time, person, door, result.
SWIPES = [
    ("a1", "08:00:00", "ann", "lobby", "Granted"),
    ("a2", "08:00:29", "bob", "lobby", "Granted"),
    ("a3", "08:00:30", "cid", "lobby", "Granted"),
    ("a4", "10:15:00", "ann", "vault", "Granted"),
    ("a5", "18:00:00", "vis", "lobby", "Granted"),
    ("a6", "18:05:00", "lone", "lobby", "Granted"),
    ("a7", "19:00:00", "bob", "vault", "Denied"),
    ("a8", "19:00:10", "bob", "yard", "Granted"),
    ("a9", "20:00:00", None, "lobby", "Granted"),
]


def at(clock: str, day: int = 5) -> dt.datetime:
    return dt.datetime.combine(dt.date(2024, 2, day), dt.time.fromisoformat(clock))


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, at(t), p, d, "B1", r, "Valid", 0.5, False, "normal", None, "f.csv", at(t)) for i, t, p, d, r in SWIPES]
    ev = canonical_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA)).cache()
    people = spark.createDataFrame([
        ("ann", "Ops", 3, False, None, None), ("bob", " ops ", 1, False, None, None), ("cid", None, 1, False, None, None),
        ("vis", None, 1, True, "ann", None), ("vis", None, 1, True, " ", None), ("lone", None, 1, True, "lone", None),
        ("old", "Ops", 2, False, None, at("00:00:00", 1) - dt.timedelta(days=60)), ("new", "Ops", None, False, None, None)],
        "person_id string, department string, clearance_level int, is_visitor boolean, host_person_id string, last_active timestamp_ntz")
    doors = spark.createDataFrame([("lobby", "F1", "A1", "D1", False, 1), ("vault", "F1", "A2", "D2", True, 4), ("spare", "gone", None, None, None, None)],
                                  "door_id string, facility_id string, area_id string, device_id string, is_critical boolean, required_clearance int")
    facilities = spark.createDataFrame([("F1", "Head office", '{"mon": "08:00-18:00"}'), ("F2", "Depot", None)],
                                       "facility_id string, facility_name string, operating_hours string")
    return ev, people, doors, facilities


def rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).collect()]


def test_facilities_add_up_to_all_events(tables):
    ev, _, doors, facilities = tables
    # Open from 08:00 to just before 18:00: a5, a6, a7 and a9 are outside. The yard and the spare door have no listed site.
    assert rows(sites.facility_report(ev, doors, facilities), "facility_id") == [
        ("F1", "Head office", 2, 8, 5, 7, 1, 7 / 8, 4), ("F2", "Depot", 0, 0, 0, 0, 0, None, None), (None, None, 1, 1, 1, 1, 0, 1.0, None)]


def test_visits_count_in_every_hour_they_touch(tables):
    ev, people, doors, _ = tables
    got = rows(sites.site_occupancy(ev, people, doors), "hour_start")
    assert got == [("F1", at("08:00:00"), 3, 0, 3), ("F1", at("09:00:00"), 1, 0, 0), ("F1", at("10:00:00"), 1, 0, 0), ("F1", at("18:00:00"), 2, 2, 2)]


def test_visitors_need_a_host_on_site(tables):
    ev, people, doors, _ = tables
    assert [(r[0], r[5]) for r in rows(sites.unaccompanied_visitors(ev, people, doors), "event_id")] == [("a6", "no_host")]
    away = ev.where("person_id != 'ann'")
    assert [(r[0], r[5]) for r in rows(sites.unaccompanied_visitors(away, people, doors), "event_id")] == [("a5", "host_absent"), ("a6", "no_host")]


def test_contacts_are_strictly_closer_than_the_limit(tables):
    first, second = at("08:00:00"), at("08:00:29")
    assert rows(sites.door_contacts(tables[0]), "person_a", "person_b") == [("ann", "bob", 1, 1, 1, first, first), ("bob", "cid", 1, 1, 1, second, second)]


def test_contacts_equal_all_pairs_at_one_busy_door(spark):
    moments = [(f"e{i:03d}", at("12:00:00") + dt.timedelta(seconds=7 * i % 301, milliseconds=i % 3), f"p{i % 5}") for i in range(150)]
    swipes = [(i, t, p, "lobby", None, "Granted", None, None, None, None, None, "f.csv", t) for i, t, p in moments]
    got = {(r[0], r[1]): (r[2], r[5], r[6]) for r in sites.door_contacts(canonical_events(spark.createDataFrame(swipes, RAW_EVENT_SCHEMA))).collect()}
    near = {}
    for n, (_, t, p) in enumerate(moments):
        for _, u, q in moments[:n]:
            if p != q and abs(t - u) < dt.timedelta(seconds=30):
                near.setdefault((min(p, q), max(p, q)), []).append(min(t, u))
    assert got == {pair: (len(ts), min(ts), max(ts)) for pair, ts in near.items()}


def test_more_contacts_are_counted_by_more_tasks(spark, monkeypatch):
    # Forty people pass one door in the same second, so all 780 pairs meet.
    swipes = [(f"e{i}", at("12:00:00"), f"p{i}", "lobby", "Granted") for i in range(40)]
    ev = spark.createDataFrame(swipes, "event_id string, timestamp timestamp_ntz, person_id string, door_id string, access_result string")
    monkeypatch.setattr(sites, "CONTACTS_PER_TASK", 50)
    met = sites.door_contacts(ev)
    assert met.rdd.getNumPartitions() == 1 + 40 * 40 // 50
    assert met.count() == met.where("contacts = 1 AND doors = 1 AND dates = 1").count() == 780


def test_review_gives_everybody_one_status(tables):
    ev, people, doors, _ = tables
    got = {r["person_id"]: (r["events"], r["critical_doors"], r["status"]) for r in sites.access_review(ev, people.where("person_id != 'cid'"), doors).collect()}
    assert got == {"ann": (2, 1, "active"), "bob": (3, 0, "active"), "cid": (1, 0, "unregistered"), "vis": (1, 0, "active"),
                   "lone": (1, 0, "active"), "old": (0, 0, "dormant"), "new": (0, 0, "never_seen")}


def test_a_colleague_makes_a_door_familiar(tables):
    ev, people, _, _ = tables
    # Bob follows Ann, who shares his department, into the lobby. The others have no colleagues.
    assert [r[0] for r in rows(sites.odd_door_visits(ev, people, "2024-02-01"), "event_id")] == ["a1", "a3", "a4", "a5", "a6", "a8"]
    assert sites.odd_door_visits(ev, people, "2024-02-06").count() == 0


def test_a_second_run_opens_no_further_ticket(spark, tables):
    ev, people, doors, facilities = tables
    store = tempfile.mkdtemp(prefix="incidents-")

    def run(events):
        return rows(incidents.open_tickets(events, people, doors, facilities, store, "2024-02-01"), "event_id")

    early = run(ev.where("event_id < 'a5'"))
    tickets = run(ev)
    assert run(ev) == tickets and all(t in tickets for t in early)
    assert len({t[0] for t in tickets}) == len(tickets)
    tailgate, again, clearance, alone, odd, _ = incidents.KINDS
    assert {t[1]: t[2:] for t in tickets} == {
        "a1": ([odd], "Head office", "A1", "D1"), "a2": ([tailgate], "Head office", "A1", "D1"), "a3": ([tailgate, odd], "Head office", "A1", "D1"),
        "a4": ([clearance, odd], "Head office", "A2", "D2"), "a5": ([odd], "Head office", "A1", "D1"),
        "a6": ([alone, odd], "Head office", "A1", "D1"), "a8": ([again, odd], None, None, None)}


def test_no_events_no_visits(tables):
    ev, people, doors, facilities = tables
    none = ev.limit(0)
    assert sites.site_occupancy(none, people, doors).count() == sites.door_contacts(none).count() == 0
    assert {r["status"] for r in sites.access_review(none, people, doors).collect()} == {"active", "never_seen"}
    assert sites.facility_report(none, doors, facilities).agg(F.sum("events")).first()[0] == 0
