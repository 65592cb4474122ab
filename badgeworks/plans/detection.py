"""The anomaly suite, its roll-ups, the learned detectors and the whole analysis job.

The suite runs some twenty detectors over one cleaned input. That input is
stored once in the shared checkpoint folder, so the detectors read a
materialised table instead of re-cleaning the raw feed each. Its findings are
stored too, under a digest of the events: every roll-up over the same events
reads them from there, and the suite runs again only when the events change.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.functions.stats import quantiles, with_scalars
from badgeworks.operators import anomalies as A
from badgeworks.operators import behavior, learned, queries, security, trends
from badgeworks.session import checkpoint_dir, model_path, scratch_path
from badgeworks.sources import saves
from badgeworks.tables import canonical, load


NEW_SINCE = "2024-03-01 00:00:00"
#: The shared findings, in the checkpoint folder. Detectors with other results need another name.
FINDINGS = "findings-1"
FINDINGS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in A.FINDING_COLUMNS)


def stored(rows: DataFrame, path: str) -> tuple[DataFrame, str]:
    """Write the rows as Parquet; return them as read back, and a digest of them in which their order does not count.

    The digest is taken while the rows are written: their number and, for two 64-bit hashes with different seeds, the
    sums of the upper and of the lower halves, which a long can hold.
    """
    seen = Observation()
    cells = [*(F.col(c) for c in rows.columns), *(F.col(c).isNull() for c in rows.columns)]
    seeds = ["_one", "_other"]
    hashed = rows.select("*", *(F.xxhash64(F.lit(seed), *cells).alias(seed) for seed in seeds))
    sums = {f"{seed}{part}": F.sum(half) for seed in seeds for part, half in
            (("_upper", F.shiftright(seed, 32)), ("_lower", F.col(seed).bitwiseAND(F.lit(0xFFFFFFFF))))}
    hashed.observe(seen, F.count(F.lit(1)).alias("rows"), *(total.alias(name) for name, total in sums.items())).drop(*seeds).write.parquet(path)
    found = seen.get
    return rows.sparkSession.read.schema(rows.schema).parquet(path), "_".join(str(found[k] or 0) for k in ("rows", *sums))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """The canonical events, stored once for jobs that read them many times."""
    return stored(canonical(spark, root), scratch_path(spark, "events"))[0]


def hourly(ev: DataFrame) -> DataFrame:
    """The hourly features, one row per active hour, kept for the learned detectors, which read them many times."""
    checkpoint_dir(ev.sparkSession)
    return A.hourly_features(ev).checkpoint()


def suite(ev: DataFrame, sensitivity: float = 0.95, include_learned: bool = True) -> DataFrame:
    """All findings of the main suite, each with its category."""
    f = A.as_findings
    main = F.col("preset") == "main"
    checkpoint_dir(ev.sparkSession)
    gaps = A.person_gaps(ev, A.HOPPING_SECONDS).select("person_id", "door_id", "prev_door_id", "gap_us").checkpoint()
    parts = [
        f(A.daily_volume_outliers(ev, sensitivity), "statistical", "daily_volume_outliers", value="events", score="z"),
        f(A.success_rate_drops(ev, sensitivity), "statistical", "success_rate_drops", value="success_rate", score="z"),
        f(A.person_volume_outliers(ev, sensitivity), "statistical", "person_volume_outliers", value="events",
          score="z"),
        f(A.after_hours_spikes(ev), "temporal", "after_hours_spikes", value="events"),
        f(A.weekend_spikes(ev), "temporal", "weekend_spikes", value="events"),
        f(A.time_clusters(ev), "temporal", "time_clusters", value="events"),
        f(A.log_gaps(ev), "temporal", "log_gaps", window_start="gap_start", value="gap_hours"),
        f(A.rapid_attempts(ev, gaps=gaps), "behavioral", "rapid_attempts", value="rapid_count"),
        f(A.door_hopping(ev, gaps), F.when(main, "behavioral").otherwise("pattern"), F.when(main, "door_hopping").otherwise(F.col("preset")),
          value="changes"),
        f(A.location_diversity(ev), "behavioral", "location_diversity", value="doors"),
        f(A.pattern_drift(ev), "behavioral", "pattern_drift", value="events", score="similarity"),
        f(A.repeated_failures(ev), "security", "repeated_failures", value="denials"),
        f(A.door_failure_spikes(ev), "security", "door_failure_spikes", value="denials", score="rate"),
        f(A.badge_anomalies(ev), "security", F.concat(F.lit("badge_anomalies_"), "scope"), value="events", score="rate"),
        f(A.device_malfunctions(ev), "security", "device_malfunctions", value="issues"),
        f(A.tailgating(ev), "security", "tailgating", value="gap_seconds"),
        f(A.routine_breaks(ev), "pattern", "routine_breaks", value="recent_mean", score="earlier_mean"),
        f(A.activity_bursts(ev), "pattern", "activity_bursts", window_start="hour_start", value="events",
          score="person_mean"),
    ]
    if include_learned:
        hf = hourly(ev)
        iso = learned.isolation_forest(hf, "hour_start", A.HOURLY_FEATURES, sensitivity).where("is_outlier")
        parts.append(f(iso, "machine_learning", "isolation_forest", window_start="hour_start", score="anomaly_score"))
        svm = learned.one_class_outliers(hf, "hour_start", A.HOURLY_FEATURES, nu=1 - sensitivity)
        parts.append(f(svm, "machine_learning", "one_class_outliers", window_start="hour_start", score="decision"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def enhanced_suite(ev: DataFrame, sensitivity: float = 0.95) -> DataFrame:
    """The lighter suite: dense hourly outliers, repeated rapid attempts and the first two event rules."""
    f = A.as_findings
    flags = A.flag_events(ev).where(F.col("rule").isin("off_hours", "late_night")).join(
        ev.select("event_id", "person_id", "door_id", "timestamp"), "event_id")
    return reduce(lambda a, b: a.unionByName(b), [
        f(A.hourly_volume_outliers(ev, sensitivity), "statistical", "hourly_volume_outliers",
          window_start="hour_start", value="events", score="z"),
        f(A.rapid_attempts(ev, min_gaps=2, confidence=0.8), "behavioral", "rapid_attempts", value="rapid_count"),
        f(flags, "temporal", "flag_events", event_date=F.to_date("timestamp"), description="rule"),
    ])


def shared_findings(ev: DataFrame, digest: str, table: str) -> DataFrame:
    """Findings of the main suite over the events, from `table` if a run over events of this digest has left them there.

    A run that stops half-way leaves nothing that others read; of two runs at once, the later one counts.
    """
    spark = ev.sparkSession
    kept = os.path.join(table, digest)
    save = (saves.live_saves(spark, kept) or [None])[-1] or saves.append(suite(ev), kept, alone=True)
    return saves.read_one(spark, kept, FINDINGS_SCHEMA, save)


def events_and_findings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The folder's events, stored once for the job, and all findings of the main suite over them."""
    ev, digest = stored(canonical(spark, root), scratch_path(spark, "events"))
    return ev, shared_findings(ev, digest, os.path.join(checkpoint_dir(spark), FINDINGS))


def findings_of(spark: SparkSession, root: str) -> DataFrame:
    """All findings of the main suite over the folder's events."""
    return events_and_findings(spark, root)[1]


def detect_all_findings(spark: SparkSession, root: str) -> DataFrame:
    """The whole anomaly suite at sensitivity 0.95, findings unioned with their category."""
    return findings_of(spark, root)


def enhanced_findings(spark: SparkSession, root: str) -> DataFrame:
    """The lighter anomaly suite: dense hourly outliers, repeated rapid attempts, off-hours and late-night flags."""
    return enhanced_suite(canonical(spark, root))


def findings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of findings by severity and type, and confidence statistics."""
    return A.findings_summary(findings_of(spark, root))


def top_findings(spark: SparkSession, root: str) -> DataFrame:
    """The ten most serious findings."""
    return A.top_findings(findings_of(spark, root))


def risk_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Overall risk score, level and advice from the findings."""
    return A.risk_assessment(findings_of(spark, root))


def findings_impact(spark: SparkSession, root: str) -> DataFrame:
    """People, doors and dates affected and the impact level."""
    return A.findings_impact(findings_of(spark, root))


def isolation_forest(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest findings over the hourly features (100 trees, worst 5 %)."""
    hf = hourly(canonical(spark, root))
    return learned.isolation_forest(hf, "hour_start", A.HOURLY_FEATURES, 0.95).where("is_outlier")


def one_class_outliers(spark: SparkSession, root: str) -> DataFrame:
    """One-class SVM findings over the hourly features (RBF kernel, ν 0.05)."""
    return learned.one_class_outliers(hourly(canonical(spark, root)), "hour_start", A.HOURLY_FEATURES, 0.05)


def clusters_fitted_on(people: DataFrame) -> DataFrame:
    """Clusters of the people, saved for later sessions and read back."""
    spark = people.sparkSession
    kept = model_path(spark, "person-clusters")
    save = saves.append(learned.fit_clusters(people, behavior.FEATURES), kept, alone=True)
    return saves.read_one(spark, kept, learned.CLUSTERS_SCHEMA, save)


def cluster_people(spark: SparkSession, root: str) -> DataFrame:
    """K-means clusters of people on standardised behaviour features, with labels; the clusters are saved."""
    people = behavior.person_features(prepared(spark, root))
    return learned.assign_clusters(people, clusters_fitted_on(people))


def score_new_people(spark: SparkSession, root: str) -> DataFrame:
    """Clusters fitted on the people seen before NEW_SINCE, and the nearest one for everybody who came later."""
    ev = prepared(spark, root)
    known = behavior.person_features(ev.where(F.col("timestamp") < F.lit(NEW_SINCE).cast("timestamp_ntz")))
    clusters = clusters_fitted_on(known)
    new = behavior.person_features(ev).join(known.select("person_id"), "person_id", "left_anti")
    people = known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    return learned.assign_clusters(people, clusters).join(people.select("person_id", "is_new"), "person_id") \
        .select("person_id", "is_new", "cluster", "label")


def _rule(src: DataFrame, category: str, rule: str, cond, text) -> DataFrame:
    return src.where(cond).select(F.lit(category).alias("category"), F.lit(rule).alias("rule"),
                                  text.alias("insight"))


def insights_of(ev: DataFrame, doors: DataFrame) -> DataFrame:
    """One row per triggered rule on trends, people, usage and layers."""
    t = trends.trend_summary(ev).crossJoin(ev.agg(E.rate(E.is_weekend()).alias("weekend_share")))
    peak = queries.hourly_distribution(ev).orderBy(F.desc("events"), "hour").limit(1)
    p = behavior.person_features(ev)
    q = quantiles(p, "events", {"q80": 0.8})
    pa = with_scalars(p, q).agg(
        F.count_if(F.col("events") > F.col("q80")).alias("above"), F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("business_rate") < 1).alias("off"), F.count_if(F.col("success_rate") < 0.8).alias("low"),
        F.count_if(F.col("doors") > 5).alias("wide"))
    d = queries.door_stats(ev).agg(F.count_if(F.col("success_rate") < 0.8).alias("low_doors"),
                                   F.count_if(F.col("events") > 100).alias("busy_doors"))
    lm = security.layer_metrics(ev, doors)
    parts = [
        _rule(t, "trend", "high_volume", F.col("events_per_day") > 100,
              F.format_string("High activity: %.1f events per day", F.col("events_per_day"))),
        _rule(peak, "trend", "peak_hour", F.lit(True), F.format_string("Peak activity at %02d:00", F.col("hour"))),
        _rule(t, "trend", "weekend_activity", F.col("weekend_share") > 0.2,
              F.format_string("Weekend activity is %.1f%% of events", 100 * F.col("weekend_share"))),
        _rule(t, "trend", "low_success", F.col("success_rate") < 0.85,
              F.format_string("Success rate is low at %.1f%%", 100 * F.col("success_rate"))),
        _rule(pa, "people", "power_users", F.col("above") > 0,
              F.format_string("%d people are above the 80th percentile of activity", F.col("above"))),
        _rule(pa, "people", "off_hours", F.col("off") > 0.1 * F.col("people"),
              F.format_string("%d people are active outside business hours", F.col("off"))),
        _rule(pa, "people", "low_success", F.col("low") > 0,
              F.format_string("%d people succeed in under 80%% of attempts", F.col("low"))),
        _rule(pa, "people", "many_doors", F.col("wide") > 0,
              F.format_string("%d people use more than 5 doors", F.col("wide"))),
        _rule(d, "usage", "low_success_doors", F.col("low_doors") > 0,
              F.format_string("%d doors succeed in under 80%% of attempts", F.col("low_doors"))),
        _rule(d, "usage", "busy_doors", F.col("busy_doors") > 0,
              F.format_string("%d doors have more than 100 events each", F.col("busy_doors"))),
        _rule(lm, "layer", "low_layer_success", (F.col("events") > 0) & (F.col("success_pct") < 90),
              F.format_string("%s layer success is %.1f%%", F.col("layer"), F.col("success_pct"))),
        _rule(lm, "layer", "layer_denials", F.col("denials") > 10,
              F.format_string("%s layer has %d denials", F.col("layer"), F.col("denials"))),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def insights(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based text insights on trends, people, usage and security layers."""
    return insights_of(prepared(spark, root), load(spark, root, "doors"))


def _section(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.to_json(F.collect_list(F.struct(*df.columns))).alias("report")) \
        .select(F.lit(name).alias("section"), "rows", "report")


def full_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Prepare events once; run the security, trend, behaviour, anomaly and chart analyses; one report.

    Each section is a small summary table serialised as JSON, one row per section.
    """
    ev, findings = events_and_findings(spark, root)
    doors = load(spark, root, "doors")
    sections = [
        ("summary", queries.event_summary(ev)),
        ("security_score", security.security_score(ev)),
        ("threats", security.threat_summary(ev)),
        ("trends", trends.trend_summary(ev)),
        ("behavior", behavior.behavior_summary(ev)),
        ("segments", behavior.segment_summary(ev)),
        ("anomalies", A.findings_summary(findings)),
        ("risk", A.risk_assessment(findings)),
        ("layers", security.layer_score(security.layer_metrics(ev, doors))),
        ("insights", insights_of(ev, doors)),
    ]
    return reduce(lambda a, b: a.unionByName(b), [_section(n, d) for n, d in sections])
