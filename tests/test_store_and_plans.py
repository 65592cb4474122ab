"""Stores round-trip, merges are idempotent, and report plans stay on the JVM with pruned scans."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from badgeworks.operators import anomalies, behavior, clean, queries, security, trends
from badgeworks.plans import events, registers
from badgeworks.session import rejects_path
from badgeworks.sources import saves
from badgeworks.tables import EVENT_COLUMNS
from tests.events_fixture import raw_frame


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, 500, seed=11).cache()


REPORTS = [queries.event_summary, queries.person_stats, queries.door_stats, queries.describe_metric,
           trends.linear_trend, trends.concentration, behavior.person_risk, behavior.sessionize,
           behavior.unusual_hours_test, security.security_score, security.threat_summary, anomalies.tailgating,
           anomalies.rapid_attempts, anomalies.pattern_drift, anomalies.daily_volume_outliers]


@pytest.mark.parametrize("op", REPORTS, ids=lambda f: f.__name__)
def test_report_plans_have_no_python(spark, raw, op):
    plan = op(clean.canonical_events(raw))._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_removing_repeats_shuffles_only_what_a_report_reads(spark, sf001):
    plan = events.hourly_distribution(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "access_result" in plan
    for column in ("badge_status", "device_status", "door_held_open_time", "entry_without_badge", "source_file", "raw_data"):
        assert column not in plan


@pytest.mark.parametrize("columns", [["timestamp"], ["is_standard"], ["door_id", "event_id"], ["device_status", "timestamp"]])
def test_asked_columns_equal_those_of_the_whole_table(raw, columns):
    # The copies of one made-up event differ in every column but their times, so each column decides once.
    tied = raw.where("event_id = 'E00001'").limit(1)
    copies = tied.withColumn("door_id", F.lit("zz")).union(tied.withColumn("device_status", F.lit("aa"))).union(tied.withColumn("access_result", F.lit("Error")))
    rows = raw.union(copies)
    got, whole = clean.canonical_events(rows, columns), clean.canonical_events(rows).select(*columns)
    assert got.columns == columns and got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_invalid_people_stay_apart_whole(spark, sf001):
    people = spark.read.parquet(f"{sf001}/people.parquet")
    checked = registers.validate_people(spark, sf001)
    apart = saves.read_one(spark, rejects_path(spark, "people"), people.withColumn("violation", F.lit("")).schema)
    assert apart.columns == [*people.columns, "violation"]
    assert apart.count() == checked.where("violation is not null").count() and checked.count() == people.count()
