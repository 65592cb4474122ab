"""Skew-safe look-backs equal plain windows; results do not depend on partitioning."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from badgeworks.functions.ordering import _slice, sessionized, with_close_previous, with_previous, with_sequence
from badgeworks.functions.stats import quantiles, values_at
from badgeworks.operators import anomalies, behavior, clean, queries
from tests.events_fixture import raw_frame
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def ev(spark):
    return clean.canonical_events(raw_frame(spark, 600)).cache()


def test_with_previous_matches_window(ev):
    w = Window.partitionBy("person_id").orderBy("timestamp", "event_id")
    plain = ev.where(F.col("person_id").isNotNull()).select(
        "event_id", F.lag("timestamp").over(w).alias("p"), F.lag("door_id").over(w).alias("d"))
    ours = with_previous(ev, "person_id", ["door_id"]).select(
        "event_id", F.col("prev_timestamp").alias("p"), F.col("prev_door_id").alias("d"))
    assert sorted(plain.collect()) == sorted(ours.collect())


def test_with_sequence_matches_row_number(ev):
    w = Window.partitionBy("door_id").orderBy("timestamp", "event_id")
    plain = ev.where(F.col("door_id").isNotNull()).select("event_id", F.row_number().over(w).alias("s"))
    ours = with_sequence(ev, "door_id").select("event_id", F.col("seq").alias("s"))
    assert sorted(plain.collect()) == sorted(ours.collect())


@pytest.fixture(scope="module")
def busy(spark):
    """One key holds half of 24,000 rows, spread over ten days with ties and long pauses."""
    rows = spark.range(24_000).select(
        F.format_string("e%06d", F.col("id")).alias("event_id"), F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 4001).alias("k"),
        F.timestamp_micros((F.pmod(F.xxhash64("id"), F.lit(864_000)) + 1_700_000_000) * 1_000_000).cast("timestamp_ntz").alias("timestamp"),
        (F.col("id") % 3 == 0).alias("odd"))
    return rows.cache()


def test_a_busy_key_equals_plain_windows(busy):
    w = Window.partitionBy("k").orderBy("timestamp", "event_id")
    gap = F.unix_micros(F.col("timestamp").cast("timestamp")) - F.unix_micros(F.lag("timestamp").over(w).cast("timestamp"))
    plain = busy.withColumn("p", F.lag("event_id").over(w)).withColumn("s", F.row_number().over(w)).withColumn("gap", gap) \
        .withColumn("run", F.sum(F.when(F.col("gap") <= 120_000_000, 0).otherwise(1)).over(w)).withColumn("odds", F.sum(F.col("odd").cast("int")).over(w))
    expected = {r["event_id"]: (r["p"], r["s"], r["run"], r["odds"]) for r in plain.collect()}
    previous = {r["event_id"]: r["prev_event_id"] for r in with_previous(busy, "k", ["odd"]).collect()}
    place = {r["event_id"]: r["seq"] for r in with_sequence(busy, "k").collect()}
    runs = {r["event_id"]: (r["run"], r["run_odd"]) for r in sessionized(busy, "k", 120_000_000, counted=("odd",)).collect()}
    assert {i: (previous[i], place[i], *runs[i]) for i in previous} == expected


@pytest.mark.parametrize("seconds", [30, 7000])
def test_close_previous_rows_equal_all_previous_rows_that_are_close(busy, seconds):
    gap = F.unix_micros(F.col("timestamp").cast("timestamp")) - F.unix_micros(F.col("prev_timestamp").cast("timestamp"))
    columns = ["event_id", "prev_event_id", "prev_odd"]
    expected = with_previous(busy, "k", ["odd"]).where(gap < seconds * 1_000_000).select(*columns).collect()
    found = with_close_previous(busy, "k", ["odd"], seconds)
    assert expected and sorted(found.select(*columns).collect()) == sorted(expected)


def test_pattern_drift_equals_the_histograms_of_ordered_events(busy):
    """Made-up people whose later events come at other hours; one of them swipes many times in the hour of the split."""
    ev = busy.where("k < 40").select("event_id", F.concat(F.lit("p"), "k").alias("person_id"), "timestamp")
    late = F.expr("CASE WHEN person_id = 'p0' AND timestamp > '2023-11-20' THEN date_trunc('day', timestamp) ELSE timestamp END").cast("timestamp_ntz")
    ev = ev.withColumn("timestamp", late).cache()
    hours = {}
    for r in ev.orderBy("timestamp", "event_id").collect():
        hours.setdefault(r["person_id"], []).append(r["timestamp"].hour)
    expected = {}
    for person, all_hours in hours.items():
        n, s = len(all_hours), math.floor(0.7 * len(all_hours))
        if n >= 5:
            a, b = all_hours[:s], all_hours[s:]
            expected[person] = 1 - math.sqrt(0.5 * sum((math.sqrt(a.count(h) / s) - math.sqrt(b.count(h) / (n - s))) ** 2 for h in range(24)))
    found = {r["person_id"]: r["similarity"] for r in anomalies.pattern_drift(ev, min_events=5).collect()}
    assert found and found == pytest.approx({p: v for p, v in expected.items() if v < 0.5})


def test_one_shuffle_finds_close_previous_rows(busy):
    plan = with_close_previous(busy, "k", [], 30)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_a_busy_key_is_spread_over_the_tasks(busy):
    dealt = busy.withColumn("_slice", _slice("timestamp")).repartition(8, "k", "_slice")
    sizes = sorted(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect())
    assert len(sizes) == 8 and sizes[-1] <= 2 * sizes[4]


def test_quantiles_match_numpy(spark):
    import numpy as np
    vals = [1, 1, 2, 3, 3, 3, 7, 10, 10, 42]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    q = quantiles(df, "v", {"a": 0.2, "b": 0.5, "c": 0.9, "d": 0.0, "e": 1.0}).first()
    for name, p in {"a": 0.2, "b": 0.5, "c": 0.9, "d": 0.0, "e": 1.0}.items():
        assert q[name] == pytest.approx(float(np.percentile(vals, p * 100)))


def test_values_at_places_equal_a_sorted_list(spark):
    rnd = random.Random(6)
    groups = {
        "continuous": [rnd.lognormvariate(0, 4) * rnd.choice([-1, 1]) for _ in range(4001)],
        "close": [1000 + i * 1e-9 for i in range(900)] + [999.9999999999999, 1000.0],
        "same": [0.1] * 500 + [0.3], "odd": [0.0, float("inf"), float("-inf"), 5e-324, -5e-324, 1e308, float("nan")], "one": [7.5]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("one", None)], "g string, v double").repartition(5)
    places = {"first": lambda n: n - n, "p95": lambda n: F.least(F.floor(n * 0.95), n - 1), "middle": lambda n: F.floor(n / 2), "last": lambda n: n - 1}
    found = {r["g"]: [str(r[p]) for p in places] for r in values_at(df, "g", "v", places).collect()}
    for g, values in groups.items():
        ordered, n = sorted(values, key=lambda v: (math.isnan(v), v)), len(values)
        assert found[g] == [str(ordered[i]) for i in (0, min(int(n * 0.95), n - 1), n // 2, n - 1)], g


def test_findings_roll_ups(spark):
    rows = [("a", "high", 0.9), ("a", "high", 0.5), ("b", "low", 0.1), ("b", "critical", 0.6)]
    findings = spark.createDataFrame(rows, "type string, severity string, confidence double")
    found = {(r["grouping"], r["value"]): r for r in anomalies.findings_summary(findings).collect()}
    assert {k: r["findings"] for k, r in found.items()} == {
        ("severity", "high"): 2, ("severity", "low"): 1, ("severity", "critical"): 1, ("type", "a"): 2, ("type", "b"): 2, ("total", None): 4}
    total = found["total", None]
    assert [round(total[f"{n}_confidence"], 9) for n in ("mean", "median", "min", "max")] == [0.525, 0.55, 0.1, 0.9]
    none = {r["grouping"]: r for r in anomalies.findings_summary(findings.limit(0)).collect()}
    assert none["total"]["findings"] == 0 and none["total"]["median_confidence"] is None


def test_sessions_cover_all_events(ev):
    s = behavior.sessionize(ev).agg(F.sum("events")).first()[0]
    assert s == ev.where(F.col("person_id").isNotNull()).count()


def test_segments_partition_people(ev):
    seg = behavior.segment_people(ev)
    assert seg.count() == ev.where(F.col("person_id").isNotNull()).select("person_id").distinct().count()
    summ = behavior.segment_summary(ev)
    assert summ.count() == 5 and summ.agg(F.sum("people")).first()[0] == seg.count()


@pytest.mark.parametrize("op", [queries.person_stats, queries.door_stats, anomalies.tailgating,
                                anomalies.rapid_attempts, behavior.sessionize, queries.event_summary,
                                behavior.time_preferences, anomalies.pattern_drift])
def test_partitioning_does_not_change_results(ev, op):
    a = rows_of_spark(op(ev))
    b = rows_of_spark(op(ev.repartition(7, "door_id")))
    c = rows_of_spark(op(ev.coalesce(1)))
    assert sorted(map(str, a)) == sorted(map(str, b)) == sorted(map(str, c))


def test_canonical_ids_unique_and_fresh(spark, ev):
    raw = raw_frame(spark, 600)
    assert ev.count() == ev.select("event_id").distinct().count()
    src = {r[0] for r in raw.select("event_id").where("event_id is not null").distinct().collect()}
    gen = [r[0] for r in ev.where(F.col("event_id").startswith("gen-")).select("event_id").collect()]
    assert gen and not (set(gen) & src)
    assert raw.where("timestamp is null").count() > 0
    assert ev.where("timestamp is null").count() == 0


def test_apply_mapping_rules(spark):
    from badgeworks.operators.mapping import apply_mapping
    df = spark.createDataFrame([("2024-01-01", "E1", "T1", "lobby", "Access Granted")],
                               "Timestamp string, `Person ID` string, `Token ID` string, `Device name` string, "
                               "`Access result` string")
    assert apply_mapping(df).columns == ["timestamp", "person_id", "token_id", "door_id", "access_result"]
    assert apply_mapping(df, learned={"Device name": "door"}).columns[3] == "door"
    with pytest.raises(ValueError):
        apply_mapping(df, manual={"Nope": "timestamp"})
