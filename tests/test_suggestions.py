"""Fields suggested for uploaded columns, and attributes read from device names."""

import pytest

from badgeworks.operators import doors, mapping, suggestions


@pytest.fixture(scope="module")
def history(spark):
    pairs = [("Event Time", "timestamp"), ("event_time", "timestamp"), ("Door Name", "door_id"), ("user_name", "person_id"),
             ("userid", "person_id"), ("Notes", "ignore"), (None, "door_id"), ("odd", None)]
    return spark.createDataFrame([([{"header": h, "field": f} for h, f in pairs],)], "mappings array<struct<header string, field string>>")


def _headers(spark, names):
    return spark.createDataFrame([(1, i, n) for i, n in enumerate(names)], "upload_id long, ordinal int, header string")


def _found(df):
    return {r["header"]: (r["field"], r["confidence"]) for r in df.collect()}


def test_names_follow_confirmed_headers(spark, history):
    found = _found(suggestions.suggest_by_name(_headers(spark, ["EVENT TIME", "eventTime", "door", "Notes", "", None, "Zone"]), history))
    assert found == {"EVENT TIME": ("timestamp", 0.95), "eventTime": ("timestamp", 0.95), "door": ("door_id", 0.7),
                     "Notes": (None, 0.0), "": (None, 0.0), None: (None, 0.0), "Zone": (None, 0.0)}


def test_header_scores_are_mean_votes(spark, history):
    headers = _headers(spark, ["name", "door colour", "UserIdent"])
    words = _found(suggestions.score_headers(headers, history))
    assert words["name"] == ("door_id", 0.5)  # "name" was confirmed once for a door and once for a person
    assert words["door colour"] == ("door_id", 0.5)
    # ^us use ser eri rid ide den ent nt$: "ent" speaks for times, the first three and "rid" for people.
    assert _found(suggestions.score_headers(headers, history, "trigrams"))["UserIdent"][0] == "person_id"


def test_values_tell_the_field(spark):
    rows = [(1, {"a": "2024-01-15 10:20:55", "b": "Granted", "c": "EMP00000001", "d": "T45302118", "e": "lab_entrance_7F", "f": "x", "g": ""}),
            (1, {"a": "20240208 112616", "b": "Access Denied", "c": "VIS00000002", "d": "BDG-000-000119", "e": "elevator 8", "f": None, "g": None}),
            (1, {"a": "03/05/2024 10:51:01 AM", "b": "maybe", "c": "EMP00000003", "d": "T1", "e": "vault", "f": "y", "g": " "})]
    df = spark.createDataFrame(rows, "upload_id long, cells map<string,string>")
    found = _found(suggestions.suggest_by_values(df, _headers(spark, list("abcdefg"))))
    assert found == {"a": ("timestamp", 0.9), "b": ("access_result", 0.6), "c": ("person_id", 0.9), "d": ("token_id", 0.6),
                     "e": ("door_id", 0.6), "f": (None, 0.0), "g": (None, 0.0)}


def test_stronger_suggestion_and_bands(spark, history):
    headers = _headers(spark, ["door", "Event Time"])
    values = spark.createDataFrame([(1, 0, "door", "person_id", 0.9), (1, 1, "Event Time", None, 0.0)],
                                   "upload_id long, ordinal int, header string, field string, confidence double")
    both = mapping.combined_suggestions(suggestions.suggest_by_name(headers, history), values)
    assert _found(both) == {"door": ("person_id", 0.9), "Event Time": ("timestamp", 0.95)}
    files = spark.createDataFrame([(1, "a.csv")], "upload_id long, filename string")
    row = mapping.suggestion_summary(both, files).first()
    assert (row["columns"], row["high"], row["low"], row["confident_columns"]) == (2, 2, 0, 2)


def test_device_names(spark):
    names = ["server-room_3F_B00000", "B00000_office_1108_door", "fire_escape_L2", "floor 51 lab", "", None, "gate"]
    found = {r["device"]: r for r in doors.classify_devices(spark.createDataFrame([(n,) for n in names], "device string")).collect()}
    assert set(found) == set(names) - {"", None}
    assert [found[n]["floor_number"] for n in names[:4]] == [3, None, 2, None]
    assert [found[n]["security_level"] for n in names[:4]] == [9, 5, 5, 7]
    assert found["fire_escape_L2"]["is_fire_escape"] and not found["gate"]["is_exit"]
    assert found["gate"]["confidence"] == 0.0


def test_doors_by_usage(spark):
    ev = spark.createDataFrame([("vault_door_2",)] * 99 + [("x",), (None,)], "door_id string")
    found = {r["door_id"]: r for r in doors.classify_doors_by_usage(ev).collect()}
    assert (found["vault_door_2"]["security_level"], found["vault_door_2"]["confidence"]) == (100, 78)  # 1 - exp(-(1 + 2) / 2)
    assert (found["x"]["security_level"], found["x"]["is_other"]) == (50, True)
    assert {r["security_level"] for r in doors.classify_doors_by_usage(ev, "low_security").collect()} == {80, 30}


def test_floors_of_a_facility(spark):
    register = spark.createDataFrame([("lab_3F", "F1", "Lab 3F", "3"), ("hall_5F", "F1", "Hall 5F", "5"), ("x", "F2", None, None)],
                                     "door_id string, facility_id string, door_name string, floor string")
    ev = spark.createDataFrame([("lab_3F",), ("hall_5F",), ("x",)], "door_id string")
    found = {r["facility_id"]: r for r in doors.estimate_floors(register, ev).collect()}
    assert (found["F1"]["floors"], found["F1"]["detector"], found["F1"]["detectors_agree"]) == (5, "cells", True)
    assert found["F2"]["floors"] is None
