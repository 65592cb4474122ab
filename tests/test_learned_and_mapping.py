"""Models recover planted structure; learned-mapping lookups follow the exact/similar/none rules."""

import datetime as dt
import random

import pytest

from badgeworks.operators import mapping
from badgeworks.operators.behavior import FEATURES
from badgeworks.sources import saves


def _points(spark, n=300, outliers=6, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((i, rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(5, 0.5)))
    far = [(12.0, -11.0, 30.0), (-15.0, 9.0, -20.0), (14.0, 14.0, 40.0), (-13.0, -12.0, 25.0), (0.0, 16.0, -25.0),
           (16.0, 0.0, -30.0)]
    for j in range(outliers):
        rows.append((n + j, *far[j]))
    return spark.createDataFrame(rows, "k long, a double, b double, c double")


def _people(spark, rows):
    return spark.createDataFrame(rows, "person_id string, " + ", ".join(f"{c} double" for c in FEATURES))


def _history(spark):
    rows = [
        ("fp1", dt.datetime(2024, 4, 1), "a.csv", ["door_id", "timestamp", "user"], [("user", "person_id")], 3, 10),
        ("fp2", dt.datetime(2024, 4, 2), "b.csv", ["door_id", "timestamp", "user", "extra"],
         [("door_id", "door_id"), ("timestamp", "timestamp")], 4, 5),
        ("fp1", dt.datetime(2024, 4, 3), "a2.csv", ["door_id", "timestamp", "user"], [("user", "person_id")], 3, 10),
    ]
    dev = "array<struct<door_id:string,floor_number:int,security_level:int,is_entry:boolean,is_exit:boolean," \
          "is_elevator:boolean,is_stairwell:boolean,is_fire_escape:boolean,manually_edited:boolean>>"
    rows = [r + (None,) for r in rows]
    return spark.createDataFrame(rows, "fingerprint string, saved_at timestamp_ntz, filename string, "
                                       "headers array<string>, mappings array<struct<header:string,field:string>>, "
                                       f"column_count int, row_count bigint, devices {dev}")


def test_lookup_exact_similar_none(spark):
    learned_ = mapping.latest_mappings(_history(spark))
    sets = spark.createDataFrame([
        (1, "a2.csv", ["user", "door_id", "timestamp"], 3, 10),
        (2, "new.csv", ["user", "door_id", "timestamp"], 3, 99),
        (3, "other.csv", ["x", "y"], 2, 1),
    ], "upload_id bigint, filename string, headers array<string>, column_count int, row_count bigint")
    got = {r["upload_id"]: (r["match"], r["fingerprint"], r["confidence"])
           for r in mapping.lookup_mapping(sets, learned_).collect()}
    assert got[1] == ("exact", "fp1", 1.0)
    assert got[2] == ("similar", "fp1", 1.0)
    assert got[3] == ("none", None, 0.0)


def test_equal_header_sets_are_compared_once(spark):
    """Made-up layouts: 40 uploads and 30 learned mappings share two sets of headers."""
    heads = [["user", "door", "time", "result"], ["user", "door", "time", "result", "note"]]
    sets = spark.createDataFrame([(i, f"u{i}.csv", heads[i % 2][::-1], 4 + i % 2, i) for i in range(40)],
                                 "upload_id bigint, filename string, headers array<string>, column_count int, row_count bigint")
    learnt = spark.createDataFrame([(f"fp{i:02}", dt.datetime(2024, 4, 1 + i // 4), f"e{i}.csv", heads[0], 4, i) for i in range(30, 0, -1)],
                                   "fingerprint string, saved_at timestamp_ntz, filename string, headers array<string>, column_count int, row_count bigint")
    got = {r["upload_id"]: (r["match"], r["fingerprint"], r["confidence"]) for r in mapping.lookup_mapping(sets, learnt).collect()}
    assert got == {i: ("similar", "fp01", 0.8 if i % 2 else 1.0) for i in range(40)}
    distinct = spark.createDataFrame([("a", heads[0]), ("b", heads[1])], "digest string, headers array<string>")
    assert sorted(map(tuple, mapping.similar_sets(distinct, distinct.where("digest = 'a'")).collect())) == [("a", "a", 1.0), ("b", "a", 0.8)]


def test_naive_bayes_predicts_confirmed_labels(spark):
    classes, weights = mapping.train_header_model(_history(spark))
    heads = spark.createDataFrame([(1, 0, "User"), (1, 1, "door_id"), (1, 2, "zzz")],
                                  "upload_id bigint, ordinal int, header string")
    got = {r["ordinal"]: (r["field"], r["probability"]) for r in mapping.predict_headers(heads, classes, weights).collect()}
    assert got[0][0] == "person_id" and got[0][1] >= 0.7
    assert got[2][0] is None


def test_mapping_stats_counts_latest_devices(spark):
    s = mapping.mapping_stats(_history(spark)).first()
    assert (s["mappings"], s["saves"], s["devices"]) == (2, 3, 0)
    assert s["latest_saved_at"] == dt.datetime(2024, 4, 3)
