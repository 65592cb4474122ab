"""Empty input, single dates, exact bin limits and odd uploads, with results worked out by hand."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from badgeworks.operators import anomalies, mapping, queries, security, text, trends
from badgeworks.operators.clean import canonical_events, quality_score
from badgeworks.sources import uploads as U
from tests.events_fixture import raw_frame


@pytest.fixture(scope="module")
def ev(spark):
    return canonical_events(raw_frame(spark, 200)).cache()


def test_no_events_give_no_score(ev):
    row = queries.dashboard_summary(ev.where("false")).first()
    assert row["events"] == 0 and row["score"] is None and row["risk_level"] is None
    assert [r["risk"] for r in security.risk_gauge(ev.where("false")).collect()] == [None]


def test_one_date_has_no_trend_strength(ev):
    day = ev.agg(F.min(F.to_date("timestamp"))).first()[0]
    rows = {r["series"]: r for r in trends.linear_trend(ev.where(F.to_date("timestamp") == F.lit(day))).collect()}
    assert rows["daily_events"]["points"] == 1 and rows["daily_events"]["strength"] is None


def test_histogram_limits_belong_to_the_bin_above(spark):
    # Made-up swipes: people with 1, 34 and 45 events; the bins are 2.2 wide, and 34 is where bin 16 begins.
    rows = [(f"E{p}-{i}", f"P{p}") for p in (1, 34, 45) for i in range(p)]
    found = queries.activity_histogram(spark.createDataFrame(rows, "event_id string, person_id string"))
    assert {r["bin"] for r in found.collect() if r["people"]} == {1, 16, 20}


def as_upload(spark, *payloads: str):
    return spark.createDataFrame([(i, f"f{i}.csv", p) for i, p in enumerate(payloads)], "upload_id long, filename string, data_url string")


def test_payload_with_a_final_line_end_is_refused(spark):
    found = U.decode_uploads(as_upload(spark, "data:text/csv;base64,QUJD", "data:text/csv;base64,QUJD\n")).orderBy("upload_id").collect()
    assert [r["ok"] for r in found] == [True, False]


def test_very_long_cells_keep_their_row_and_the_next(spark):
    data = base64.b64encode(("a,b\n1," + "x" * 200_000 + "\n2,y\n").encode()).decode()
    rows = U.upload_rows(as_upload(spark, "data:text/csv;base64," + data)).orderBy("row_number").collect()
    assert [len(r["cells"]["b"]) for r in rows] == [200_000, 1]


def test_skipped_uploads_name_missing_fields_in_order(spark):
    files = spark.createDataFrame([(1, "a.csv"), (2, "b.csv"), (3, "c.xls")], "upload_id long, filename string")
    headers = spark.createDataFrame([(1, i, h) for i, h in enumerate(("timestamp", "person_id", "door_id", "access_result"))] + [(2, 0, "door_id"), (2, 1, "zzz")],
                                    "upload_id long, ordinal int, header string")
    found = {r["upload_id"]: r for r in mapping.skipped_uploads(files, headers).collect()}
    assert set(found) == {2, 3}
    assert found[2]["missing_fields"] == ["person_id", "access_result", "timestamp"] and found[2]["headers"] == ["door_id", "zzz"]
    assert found[3]["missing_fields"] == mapping.REQUIRED_FIELDS and found[3]["headers"] == []


def test_harmless_text_is_valid(spark):
    # Made-up cells: everyday words that are also SQL keywords, then real attempts.
    cells = [("ok1", "Please select a door and update the list"), ("ok2", "R&D -- west wing (drop zone)"), ("bad1", "x' or 1=1"),
             ("bad2", "1; DROP TABLE users"), ("bad3", "<img src=x onerror=alert(1)>"), ("bad4", "..%2f..%2fetc/passwd")]
    found = {r["row_key"]: r["valid"] for r in text.scan_unsafe_text(
        spark.createDataFrame([("t", k, "c", v) for k, v in cells], "source string, row_key string, column_name string, text string")).collect()}
    assert found == {k: k.startswith("ok") for k, _ in cells}


FINDING = "type string, severity string, confidence double, person_id string, door_id string, event_date date, window_start timestamp_ntz"


def test_badge_advice_and_impact(spark):
    day = dt.date(2024, 1, 2)
    rows = [("badge_anomalies_person", "medium", 0.5, "P1", None, day, None)] + [("log_gaps", "critical", 1.0, None, None, day, None)] * 3
    found = spark.createDataFrame(rows, FINDING)
    assert any("badge status" in a for a in anomalies.risk_assessment(found).first()["advice"])
    impact = anomalies.findings_impact(found).first()
    assert impact["critical"] == 0 and impact["impact"] == "minimal"


def test_clearance_breaches(spark):
    ev = spark.createDataFrame([("e1", None, "P1", "D1", "Granted"), ("e2", None, "P2", "D1", "Granted"), ("e3", None, "P1", "D2", "Granted"),
                                ("e4", None, "P1", "D1", "Denied"), ("e5", None, "P9", "D1", "Granted")],
                               "event_id string, timestamp timestamp_ntz, person_id string, door_id string, access_result string")
    people = spark.createDataFrame([("P1", None), ("P1", 2), ("P2", 5)], "person_id string, clearance_level int")
    doors = spark.createDataFrame([("D1", 3), ("D2", None)], "door_id string, required_clearance int")
    found = security.clearance_breaches(ev, people, doors).collect()
    assert [(r["event_id"], r["clearance_level"], r["required_clearance"]) for r in found] == [("e1", 2, 3)]


def test_door_look_ups(spark):
    doors = spark.createDataFrame([("D1", "FAC001", True), ("D2", "FAC001", None), ("D3", None, True), ("D4", "FAC002", False)],
                                  "door_id string, facility_id string, is_critical boolean") \
        .withColumns({c: F.lit(None).cast("string") for c in ("door_name", "floor", "door_type")}) \
        .withColumns({"required_clearance": F.lit(1), "is_active": F.lit(True)})
    assert sorted((r["lookup"], r["door_id"]) for r in queries.look_up_doors(doors, "FAC001").collect()) == \
        [("critical", "D1"), ("critical", "D3"), ("facility", "D1"), ("facility", "D2")]


def test_repeated_rows_are_found_without_moving_whole_rows(spark):
    rows = [("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), ("", "ab", 0.0), (None, "ab", 0.0), (None, "ab", 0.0), ("n", None, None), (None, "n", None)]
    score = quality_score(spark.createDataFrame(rows, "x string, y string, z double"))
    assert score.select("rows", "missing_cells", "repeated_rows").first() == (8, 6, 2)
    plan = score._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(x" not in plan and "hashpartitioning(row" in plan
