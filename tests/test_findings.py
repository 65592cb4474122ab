"""The detector suites, their most serious findings and the text insights, on one made-up day worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from badgeworks.operators import anomalies
from badgeworks.operators.clean import canonical_events
from badgeworks.plans import detection
from badgeworks.tables import RAW_EVENT_SCHEMA

DAY = dt.datetime(2024, 2, 5)  # a Monday


@pytest.fixture(scope="module")
def ev(spark):
    """Ann is denied six times, Cid follows Bob within ten seconds, and Dan has an expired badge at a reader that is offline."""
    swipes = [("ann", "d1", h, 0, "Denied", "Valid", "normal") for h in range(9, 15)]
    swipes += [("bob", "d2", 15, 0, "Granted", "Valid", "normal"), ("cid", "d2", 15, 10, "Granted", "Valid", "normal")]
    swipes += [("dan", "d3", h, 0, "Granted", "Expired", "offline") for h in (16, 17, 18)]
    rows = [(f"e{i}", DAY + dt.timedelta(hours=h, seconds=s), p, d, "B1", r, b, 0.5, False, v, None, "f.csv", DAY)
            for i, (p, d, h, s, r, b, v) in enumerate(swipes)]
    return canonical_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA)).cache()


def by_type(findings):
    return {r["type"]: r["count"] for r in findings.groupBy("type").count().collect()}


def test_suite_finds_what_was_planted_and_nothing_else(ev):
    assert by_type(detection.suite(ev, include_learned=False)) == {
        "repeated_failures": 1, "door_failure_spikes": 1, "tailgating": 1, "badge_anomalies_overall": 1, "badge_anomalies_person": 1,
        "device_malfunctions": 1}


def test_findings_are_shared_until_the_events_change(ev, tmp_path, monkeypatch):
    runs = []
    monkeypatch.setattr(detection, "suite", lambda rows: runs.append(1) or anomalies.as_findings(anomalies.repeated_failures(rows), "security", "repeated_failures"))
    table = str(tmp_path / "findings")
    one, digest = detection.stored(ev, str(tmp_path / "one"))
    again, same = detection.stored(ev.repartition(5), str(tmp_path / "again"))
    fewer, other = detection.stored(ev.where("person_id <> 'ann'"), str(tmp_path / "fewer"))
    none, empty = detection.stored(ev.limit(0), str(tmp_path / "none"))
    assert digest == same and len({digest, other, empty}) == 3 and one.count() == again.count() == 11
    assert [detection.shared_findings(rows, d, table).count() for rows, d in ((one, digest), (again, same), (fewer, other), (none, empty))] == [1, 1, 0, 0]
    assert len(runs) == 3


def test_hourly_features_are_kept_for_the_detectors(ev):
    assert "Aggregate" not in detection.hourly(ev)._jdf.queryExecution().optimizedPlan().toString()


def test_digest_tells_where_a_null_stands(spark, tmp_path):
    rows = [spark.createDataFrame([r], "a string, b string") for r in (("x", None), (None, "x"))]
    assert len({detection.stored(r, str(tmp_path / str(i)))[1] for i, r in enumerate(rows)}) == 2


def test_roll_ups_of_known_findings(spark):
    rows = [("a", "high", 0.9), ("a", "high", 0.5), ("b", "low", 0.8), (None, "medium", 0.6)]
    found = anomalies.as_findings(spark.createDataFrame(rows, "person_id string, severity string, confidence double"), "security", "tailgating")
    summary = {(r["grouping"], r["value"]): r for r in anomalies.findings_summary(found).collect()}
    assert {k: r["findings"] for k, r in summary.items()} == {
        ("severity", "high"): 2, ("severity", "low"): 1, ("severity", "medium"): 1, ("type", "tailgating"): 4, ("total", None): 4}
    total = summary["total", None]
    assert [total[f"{k}_confidence"] for k in ("mean", "median", "min", "max")] == pytest.approx([0.7, 0.7, 0.5, 0.9])
    risk = anomalies.risk_assessment(found).first()  # (5 × 0.9 + 5 × 0.5 + 0.8 + 2 × 0.6) × 100 ÷ 40
    assert risk["risk_score"] == pytest.approx(22.5) and risk["risk_level"] == "low"
    impact = anomalies.findings_impact(found).first()
    assert (impact["people"], impact["doors"], impact["security_findings"], impact["impact"]) == (2, 0, 4, "moderate")


def test_lighter_suite_flags_late_events(ev):
    late = ev.where("person_id = 'dan'").withColumn("timestamp", F.expr("timestamp + INTERVAL 6 HOURS"))  # 22:00, 23:00 and midnight
    found = detection.enhanced_suite(late)
    assert by_type(found) == {"flag_events": 5}
    assert {r["description"]: r["count"] for r in found.groupBy("description").count().collect()} == {"off_hours": 3, "late_night": 2}


def test_most_serious_findings_come_first(spark):
    rows = [("a", "low", 0.9), ("b", "critical", 0.2), ("c", "high", 0.5), ("d", "high", 0.8), ("e", None, 1.0)]
    found = anomalies.as_findings(spark.createDataFrame(rows, "person_id string, severity string, confidence double"), "x", "y")
    assert [(r["rank"], r["person_id"]) for r in anomalies.top_findings(found, k=4).orderBy("rank").collect()] == [(1, "b"), (2, "d"), (3, "c"), (4, "a")]


def test_insights_name_the_rules_that_hold(spark, ev):
    doors = spark.createDataFrame([("d1", "Core"), ("d2", "Perimeter"), ("d3", "Perimeter")], "door_id string, layer string")
    got = {(r["category"], r["rule"]): r["insight"] for r in detection.insights_of(ev, doors).collect()}
    assert set(got) == {("trend", "peak_hour"), ("trend", "low_success"), ("people", "power_users"), ("people", "low_success"),
                        ("usage", "low_success_doors"), ("layer", "low_layer_success")}
    assert got["trend", "peak_hour"] == "Peak activity at 15:00" and got["trend", "low_success"] == "Success rate is low at 45.5%"
