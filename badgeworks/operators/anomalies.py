"""Rule-based and statistical anomaly detectors, and roll-ups of their findings.

Each detector returns its own columns; `as_findings` maps any of them onto the
common `findings` schema so that a suite can be unioned and summarised.
Population statistics are one-row aggregates broadcast to the rows they score;
ordered look-backs use the (key, date)-partitioned helpers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.functions.ordering import with_close_previous
from badgeworks.functions.stats import values_at, with_scalars, z_star

FINDING_COLUMNS = [
    ("category", "string"), ("type", "string"), ("severity", "string"), ("confidence", "double"),
    ("person_id", "string"), ("door_id", "string"), ("event_id", "string"), ("event_date", "date"),
    ("window_start", "timestamp_ntz"), ("value", "double"), ("score", "double"), ("description", "string"),
]
SEVERITY_RANK = {"critical": 4, "high": 3, "medium": 2, "low": 1}


def _sev(col: str = "severity") -> Column:
    return F.coalesce(*[F.when(F.col(col) == k, F.lit(v)) for k, v in SEVERITY_RANK.items()], F.lit(0))


def _zscored(counts: DataFrame, value: str, pop: bool, min_rows: int | None = None) -> DataFrame:
    """Attach z = |x − mean| ÷ sd (population or sample); rows only when sd > 0 and enough rows."""
    sd = F.stddev_pop(value) if pop else F.stddev_samp(value)
    st = counts.agg(F.avg(value).alias("_mean"), sd.alias("_sd"), F.count(F.lit(1)).alias("_rows"))
    out = with_scalars(counts, st).where(F.col("_sd") > 0)
    if min_rows is not None:
        out = out.where(F.col("_rows") > min_rows)
    return out.withColumn("z", F.abs(F.col(value) - F.col("_mean")) / F.col("_sd"))


def daily_volume_outliers(ev: DataFrame, sensitivity: float = 0.95) -> DataFrame:
    """Dates whose volume is a z-score (population sd) outlier; needs more than 2 dates."""
    d = ev.groupBy(E.event_date().alias("event_date")).agg(F.count(F.lit(1)).alias("events"))
    z = _zscored(d, "events", pop=True, min_rows=2).where(F.col("z") > z_star(sensitivity))
    return z.select("event_date", "events", "z", F.when(F.col("z") > 3, "high").otherwise("medium").alias("severity"),
                    F.least(F.lit(0.99), F.col("z") / 4).alias("confidence"))


# Daily volume on the sample sd: dates needed, least z, and how many sd the band spans each way.
DAILY_BANDS = {"trend": (2, 2.5, 2.5), "chart": (4, 2.0, 2.0)}


def daily_volume_bands(ev: DataFrame) -> DataFrame:
    """Dates outside the usual band of volume, under the trend and chart presets.

    `trend` takes z > 2.5. `chart` takes z > 2 and needs more than 3 dates. `direction` tells whether the
    date lies above or below the mean; the band is the range that the preset accepts.
    """
    d = ev.groupBy(E.event_date().alias("event_date")).agg(F.count(F.lit(1)).alias("events"))
    z = _zscored(d, "events", pop=False)
    direction = F.when(F.col("events") > F.col("_mean"), "high").otherwise("low")
    found = [F.when((F.col("_rows") >= rows) & (F.col("z") > least),
                    F.struct(F.lit(name).alias("preset"), direction.alias("direction"),
                             (F.col("_mean") - width * F.col("_sd")).alias("lower_band"),
                             (F.col("_mean") + width * F.col("_sd")).alias("upper_band")))
             for name, (rows, least, width) in DAILY_BANDS.items()]
    return z.select("event_date", "events", "z", F.inline(F.array_compact(F.array(*found)))) \
        .select("preset", "event_date", "events", "z", "direction", "lower_band", "upper_band")


def person_volume_bands(ev: DataFrame) -> DataFrame:
    """Chart preset of the per-person volume detector: more than 3 people, z (sample sd) > 2.5."""
    p = ev.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.count(F.lit(1)).alias("events"))
    z = _zscored(p, "events", pop=False, min_rows=3).where(F.col("z") > 2.5)
    return z.select("person_id", "events", "z")


def sparse_hourly_outliers(ev: DataFrame) -> DataFrame:
    """Sparse preset of the hourly detector over active clock hours: needs at least 3 hours; count >
    mean + 2 sd → 'high' above 1.5 × that bound, else 'medium'."""
    h = ev.groupBy(E.hour_start().alias("hour_start")).agg(F.count(F.lit(1)).alias("events"))
    st = h.agg(F.avg("events").alias("_mean"), F.stddev_samp("events").alias("_sd"), F.count(F.lit(1)).alias("_n"))
    bound = F.col("_mean") + 2 * F.col("_sd")
    h = with_scalars(h, st).where((F.col("_n") >= 3) & (F.col("events") > bound))
    return h.select("hour_start", "events", F.when(F.col("events") > 1.5 * bound, "high").otherwise("medium")
                    .alias("severity"))


def success_rate_drops(ev: DataFrame, sensitivity: float = 0.95) -> DataFrame:
    """Dates whose success rate is a low z-score outlier below 0.8."""
    d = ev.groupBy(E.event_date().alias("event_date")).agg(E.rate(E.is_granted()).alias("success_rate"))
    d = d.withColumn("success_rate", F.col("success_rate").cast("double"))
    z = _zscored(d, "success_rate", pop=True, min_rows=2)
    z = z.where((F.col("z") > z_star(sensitivity)) & (F.col("success_rate") < 0.8))
    return z.select("event_date", "success_rate", "z",
                    F.when(F.col("success_rate") < 0.5, "critical").otherwise("high").alias("severity"),
                    F.least(F.lit(0.99), F.col("z") / 4).alias("confidence"))


def person_volume_outliers(ev: DataFrame, sensitivity: float = 0.95) -> DataFrame:
    """People whose event count is a z-score (population sd) outlier; needs more than 2 people."""
    p = ev.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.count(F.lit(1)).alias("events"))
    z = _zscored(p, "events", pop=True, min_rows=2).where(F.col("z") > z_star(sensitivity))
    return z.select("person_id", "events", "z", F.when(F.col("z") > 3, "high").otherwise("medium").alias("severity"),
                    F.least(F.lit(0.99), F.col("z") / 4).alias("confidence"))


def hourly_volume_outliers(ev: DataFrame, sensitivity: float = 0.95) -> DataFrame:
    """Clock hours with outlying volume on the dense, zero-filled hourly series."""
    h = ev.groupBy(E.hour_start().alias("hour_start")).agg(F.count(F.lit(1)).alias("events"))
    rng = h.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b"), F.sum("events").alias("_total"))
    # The spine has one row per clock hour of the observed range.
    spine = rng.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"), "_total")
    dense = spine.join(h, "hour_start", "left").withColumn("events", F.coalesce("events", F.lit(0)))
    z = _zscored(dense, "events", pop=False, min_rows=5).where(F.col("_total") > 10)
    thr = 2.0 if sensitivity <= 0.9 else 2.5
    z = z.where(F.col("z") > thr)
    return z.select("hour_start", F.col("events").cast("bigint"), "z",
                    F.when(F.col("events") > F.col("_mean"), "medium").otherwise("low").alias("severity"),
                    F.least(F.lit(0.95), F.col("z") / 3).alias("confidence"))


def hour_of_day_outliers(ev: DataFrame) -> DataFrame:
    """Hours of day whose total volume is an outlier (sample sd, z > 2.5)."""
    h = ev.groupBy(E.hour().alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    z = _zscored(h, "events", pop=False).where(F.col("z") > 2.5)
    return z.select("hour", "events", "z", F.when(F.col("z") > 3, "high").otherwise("medium").alias("severity"))


def _mean_sd(df: DataFrame, value: str) -> DataFrame:
    return with_scalars(df, df.agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")))


def after_hours_spikes(ev: DataFrame) -> DataFrame:
    """Dates whose off-hours count exceeds mean + 2 sd of such counts and 10."""
    d = ev.where(E.is_off_hours()).groupBy(E.event_date().alias("event_date")).agg(F.count(F.lit(1)).alias("events"))
    d = _mean_sd(d, "events").where((F.col("events") > F.col("_mean") + 2 * F.col("_sd")) & (F.col("events") > 10))
    return d.select("event_date", "events", F.lit("high").alias("severity"), F.lit(0.85).alias("confidence"))


def weekend_spikes(ev: DataFrame) -> DataFrame:
    """Weekend dates with more than 3 × the weekend mean and more than 20 events."""
    d = ev.where(E.is_weekend()).groupBy(E.event_date().alias("event_date")).agg(F.count(F.lit(1)).alias("events"))
    d = _mean_sd(d, "events").where((F.col("events") > 3 * F.col("_mean")) & (F.col("events") > 20))
    return d.select("event_date", "events", F.lit("medium").alias("severity"), F.lit(0.75).alias("confidence"))


def time_clusters(ev: DataFrame) -> DataFrame:
    """Fifteen-minute buckets above mean + 3 sd; needs more than 10 buckets."""
    b = ev.groupBy(E.quarter_start().alias("window_start")).agg(F.count(F.lit(1)).alias("events"))
    st = b.agg(F.avg("events").alias("_mean"), F.stddev_samp("events").alias("_sd"), F.count(F.lit(1)).alias("_n"))
    b = with_scalars(b, st).where((F.col("_n") > 10) & (F.col("events") > F.col("_mean") + 3 * F.col("_sd")))
    return b.select("window_start", "events", F.lit("medium").alias("severity"), F.lit(0.75).alias("confidence"))


def log_gaps(ev: DataFrame, over_hours: float = 6.0) -> DataFrame:
    """Silent periods longer than `over_hours` in the whole log.

    Any such gap lies between two consecutive non-empty clock hours, so only
    the per-hour minimum and maximum are ordered (one row per active hour).
    """
    b = ev.groupBy(E.hour_start().alias("_h")).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    w = Window.orderBy("_h")  # one row per active clock hour
    b = b.withColumn("gap_start", F.lag("_last").over(w)).where(F.col("gap_start").isNotNull())
    b = b.withColumn("gap_hours", (E.micros("_first") - E.micros("gap_start")) / 3.6e9)
    return b.where(F.col("gap_hours") > over_hours).select(
        "gap_start", F.col("_first").alias("gap_end"), "gap_hours", F.lit("low").alias("severity"),
        F.lit(0.6).alias("confidence"))


def person_gaps(ev: DataFrame, within_seconds: float) -> DataFrame:
    """Events less than `within_seconds` after the same person's previous one, with the gap and the door before."""
    g = with_close_previous(ev.select("person_id", "timestamp", "event_id", "door_id"), "person_id", ["door_id"], within_seconds)
    return g.withColumn("gap_us", E.micros("timestamp") - E.micros("prev_timestamp"))


def rapid_attempts(ev: DataFrame, within_seconds: float = 30.0, min_gaps: int = 1,
                   severity: str = "high", confidence: float = 0.9, gaps: DataFrame | None = None) -> DataFrame:
    """People with gaps strictly under `within_seconds` between consecutive attempts.

    Presets: main (1 gap, high, 0.9) and `enhanced` (min_gaps=2, high, 0.8). `gaps` are the `person_gaps` of
    the events, where they are known for at least that time.
    """
    g = (person_gaps(ev, within_seconds) if gaps is None else gaps).groupBy("person_id").agg(
        E.count_where(F.col("gap_us") < int(within_seconds * 1e6)).alias("rapid_count"))
    return g.where(F.col("rapid_count") >= min_gaps).select(
        "person_id", "rapid_count", F.lit(severity).alias("severity"), F.lit(confidence).alias("confidence"))


def rapid_summary(ev: DataFrame, within_seconds: float = 60.0) -> DataFrame:
    """Events and people with a gap under `within_seconds` to their previous event."""
    return person_gaps(ev, within_seconds).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("person_id").alias("people"))


#: Name, seconds between two doors, changes to exceed, severity and confidence.
DOOR_HOPPING_PRESETS = [("main", 5 * 60, 3, "medium", 0.8), ("rapid_sequence", 60, 2, "low", 0.5)]


HOPPING_SECONDS = max(seconds for _, seconds, *_ in DOOR_HOPPING_PRESETS)


def door_hopping(ev: DataFrame, gaps: DataFrame | None = None) -> DataFrame:
    """People switching doors rapidly, under the main and rapid-sequence presets.

    `gaps` are the `person_gaps` of the events within HOPPING_SECONDS, where they are known.
    """
    g = person_gaps(ev, HOPPING_SECONDS) if gaps is None else gaps
    change = F.col("door_id").isNotNull() & F.col("prev_door_id").isNotNull() & (F.col("door_id") != F.col("prev_door_id"))
    aggs = [E.count_where(change & (F.col("gap_us") < secs * 1_000_000)).alias(name)
            for name, secs, _, _, _ in DOOR_HOPPING_PRESETS]
    found = [F.when(F.col(name) > more, F.struct(F.lit(name).alias("preset"), F.col(name).alias("changes"), F.lit(sev).alias("severity"),
                                                 F.lit(conf).alias("confidence")))
             for name, _, more, sev, conf in DOOR_HOPPING_PRESETS]
    return g.groupBy("person_id").agg(*aggs).select("person_id", F.inline(F.array_compact(F.array(*found)))) \
        .select("preset", "person_id", "changes", "severity", "confidence")


def location_diversity(ev: DataFrame) -> DataFrame:
    """People using more distinct doors than mean + 2 sd."""
    p = ev.where(F.col("person_id").isNotNull() & F.col("door_id").isNotNull()) \
        .groupBy("person_id").agg(F.count_distinct("door_id").alias("doors"))
    p = _mean_sd(p, "doors").where(F.col("doors") > F.col("_mean") + 2 * F.col("_sd"))
    return p.select("person_id", "doors", F.lit("low").alias("severity"), F.lit(0.7).alias("confidence"))


def _person_hours(ev: DataFrame) -> DataFrame:
    """Events `n` of each person in each clock hour."""
    return ev.where(F.col("person_id").isNotNull()).groupBy("person_id", E.hour_start().alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))


def pattern_drift(ev: DataFrame, min_events: int = 10, split: float = 0.7) -> DataFrame:
    """People whose recent hour-of-day histogram drifts from their earlier one (Hellinger affinity < 0.5).

    All events of a clock hour fall into the same bin, so counts by person and clock hour tell how many of
    them are among the earlier ones; single events need no order.
    """
    ph = _person_hours(ev)
    person = Window.partitionBy("person_id")
    before = person.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)  # one row per active hour of a person
    ph = ph.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("events", F.sum("n").over(person)) \
        .where(F.col("events") >= min_events).withColumn("s", F.floor(F.lit(split) * F.col("events").cast("double")))
    earlier = F.greatest(F.lit(0), F.least(F.col("n"), F.col("s") - F.col("before")))
    ph = ph.groupBy("person_id", F.hour("hour_start").alias("h")).agg(
        F.sum(earlier).alias("a"), F.sum(F.col("n") - earlier).alias("b"), F.first("s").alias("s"), F.first("events").alias("events"))
    p = F.col("a") / F.col("s")
    q = F.col("b") / (F.col("events") - F.col("s"))
    ph = ph.withColumn("d2", F.pow(F.sqrt(p) - F.sqrt(q), 2))
    sim = ph.groupBy("person_id", "events").agg((1 - F.sqrt(0.5 * F.sum("d2"))).alias("similarity"))
    return sim.where(F.col("similarity") < 0.5).select("person_id", "events", "similarity",
                                                       F.lit("medium").alias("severity"), F.lit(0.75).alias("confidence"))


def repeated_failures(ev: DataFrame) -> DataFrame:
    """People with at least 5 denials, and the doors involved."""
    d = ev.where(E.is_denied() & F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("denials"), F.array_sort(F.collect_set("door_id")).alias("doors"))
    d = d.where(F.col("denials") >= 5)
    return d.select("person_id", "denials", "doors",
                    F.when(F.col("denials") >= 10, "critical").otherwise("high").alias("severity"),
                    F.lit(0.95).alias("confidence"))


def door_failure_spikes(ev: DataFrame) -> DataFrame:
    """Doors with denial rate above 0.3 and at least 5 denials."""
    d = ev.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_denied()).alias("denials"))
    d = d.withColumn("rate", (F.col("denials") / F.col("events")).cast("double"))
    return d.where((F.col("rate") > 0.3) & (F.col("denials") >= 5)).select(
        "door_id", "events", "denials", "rate", F.lit("high").alias("severity"), F.lit(0.85).alias("confidence"))


def badge_anomalies(ev: DataFrame) -> DataFrame:
    """Overall bad-badge rate above 0.1, and people with at least 3 bad-badge events."""
    t = ev.agg(E.count_where(E.is_bad_badge()).alias("events"), E.rate(E.is_bad_badge()).alias("rate"))
    overall = t.where(F.col("rate") > 0.1).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("person_id"), "events",
        F.col("rate").cast("double"), F.lit("high").alias("severity"), F.lit(0.9).alias("confidence"))
    p = ev.where(E.is_bad_badge() & F.col("person_id").isNotNull()).groupBy("person_id") \
        .agg(F.count(F.lit(1)).alias("events")).where(F.col("events") >= 3)
    person = p.select(F.lit("person").alias("scope"), "person_id", "events", F.lit(None).cast("double").alias("rate"),
                      F.lit("medium").alias("severity"), F.lit(0.85).alias("confidence"))
    return overall.unionByName(person)


def device_malfunctions(ev: DataFrame) -> DataFrame:
    """Doors with at least 3 abnormal device states."""
    d = ev.where(E.is_device_issue() & F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("issues"), F.array_sort(F.collect_set("device_status")).alias("statuses"))
    return d.where(F.col("issues") >= 3).select("door_id", "issues", "statuses", F.lit("medium").alias("severity"),
                                                F.lit(0.8).alias("confidence"))


def tailgating(ev: DataFrame, within_seconds: float = 30.0) -> DataFrame:
    """Granted entries strictly less than `within_seconds` after the previous granted entry at the door."""
    g = ev.where(E.is_granted() & F.col("door_id").isNotNull()).select("door_id", "timestamp", "event_id", "person_id")
    g = with_close_previous(g, "door_id", [], within_seconds)
    g = g.withColumn("gap_seconds", (E.micros("timestamp") - E.micros("prev_timestamp")) / 1e6)
    return g.select("event_id", "door_id", "person_id", "gap_seconds", F.lit("medium").alias("severity"),
                    F.lit(0.6).alias("confidence"))


def routine_breaks(ev: DataFrame, min_events: int = 7, min_days: int = 3, recent_days: int = 3) -> DataFrame:
    """People whose last three active days depart from their earlier mean by more than that mean."""
    pdc = ev.where(F.col("person_id").isNotNull()).groupBy("person_id", E.event_date().alias("d")) \
        .agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("person_id").orderBy(F.desc("d"))  # one row per active day of a person
    pdc = pdc.withColumn("_rk", F.row_number().over(w))
    p = pdc.groupBy("person_id").agg(
        F.sum("c").alias("events"), F.count(F.lit(1)).alias("days"),
        F.avg(F.when(F.col("_rk") <= recent_days, F.col("c"))).alias("recent_mean"),
        F.avg(F.when(F.col("_rk") > recent_days, F.col("c"))).alias("earlier_mean"))
    p = p.where((F.col("events") >= min_events) & (F.col("days") > min_days))
    p = p.where(F.abs(F.col("recent_mean") - F.col("earlier_mean")) > F.col("earlier_mean"))
    return p.select("person_id", F.col("recent_mean").cast("double"), F.col("earlier_mean").cast("double"),
                    F.lit("low").alias("severity"), F.lit(0.6).alias("confidence"))


def activity_bursts(ev: DataFrame) -> DataFrame:
    """Person-hours with more than 5 × the person's mean over active hours and more than 10 events."""
    ph = _person_hours(ev).withColumnRenamed("n", "events")
    ph = ph.withColumn("person_mean", F.avg("events").over(Window.partitionBy("person_id")))
    ph = ph.where((F.col("events") > 5 * F.col("person_mean")) & (F.col("events") > 10))
    return ph.select("person_id", "hour_start", "events", "person_mean", F.lit("medium").alias("severity"),
                     F.lit(0.7).alias("confidence"))


# Per-event rules: name, severity, confidence. The confidences of the last two are our own choice.
FLAG_RULES = [("off_hours", "medium", 0.7), ("late_night", "low", 0.6), ("night_window", "medium", 0.75),
              ("failure", "high", 0.9)]


def flag_events(ev: DataFrame) -> DataFrame:
    """Per-event rule flags for off-hours, night windows and failed results (no caps)."""
    h = E.hour()
    r = F.lower(F.col("access_result"))
    conds = {"off_hours": E.is_off_hours(), "late_night": (h >= 23) | (h <= 5), "night_window": (h >= 22) | (h <= 5),
             "failure": F.coalesce(r.contains("denied") | r.contains("fail") | r.contains("reject"), F.lit(False))}
    rules = F.array(*[F.when(conds[n], F.struct(F.lit(n).alias("rule"), F.lit(s).alias("severity"),
                                                F.lit(c).alias("confidence"))) for n, s, c in FLAG_RULES])
    return ev.select("event_id", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("f")) \
        .select("event_id", "f.rule", "f.severity", "f.confidence")


HOURLY_FEATURES = ["events", "people", "doors", "success_rate", "hour", "is_weekend", "is_business", "hour_sin",
                   "hour_cos", "prev_events", "prev_success"]


def hourly_features(ev: DataFrame) -> DataFrame:
    """Eleven features per active clock hour for the learned detectors."""
    h = ev.groupBy(E.hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("person_id").alias("people"),
        F.count_distinct("door_id").alias("doors"), E.rate(E.is_granted()).alias("success_rate"))
    hr = F.hour("hour_start")
    h = h.withColumn("hour", hr).withColumn("is_weekend", (F.weekday("hour_start") >= 5).cast("double")) \
        .withColumn("is_business", hr.between(8, 18).cast("double")) \
        .withColumn("hour_sin", F.sin(2 * 3.141592653589793 * hr / 24)) \
        .withColumn("hour_cos", F.cos(2 * 3.141592653589793 * hr / 24))
    w = Window.orderBy("hour_start")  # one row per active clock hour
    allw = Window.partitionBy(F.lit(1))
    h = h.withColumn("prev_events", F.coalesce(F.lag("events").over(w).cast("double"), F.avg("events").over(allw))) \
        .withColumn("prev_success", F.coalesce(F.lag("success_rate").over(w).cast("double"),
                                               F.avg("success_rate").over(allw)))
    return h.select("hour_start", *[F.col(c).cast("double").alias(c) for c in HOURLY_FEATURES])


def as_findings(df: DataFrame, category: Column | str, type_: Column | str, **cols: Column | str) -> DataFrame:
    """Map a detector's rows onto the findings schema; unnamed fields are null.

    A string names the category or type of all rows; a column gives each row its own.
    """
    out = []
    for name, dtype in FINDING_COLUMNS:
        if name == "category":
            expr = F.lit(category)
        elif name == "type":
            expr = F.lit(type_)
        elif name in cols:
            v = cols[name]
            expr = F.col(v) if isinstance(v, str) else v
        elif name in df.columns and name not in ("value", "score", "description"):
            expr = F.col(name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(dtype).alias(name))
    return df.select(*out)


def findings_summary(findings: DataFrame) -> DataFrame:
    """Counts by severity and by type; mean, median, min and max confidence overall."""
    by_sev = findings.groupBy(F.col("severity").alias("value")).agg(F.count(F.lit(1)).alias("findings")) \
        .select(F.lit("severity").alias("grouping"), "value", "findings")
    by_type = findings.groupBy(F.col("type").alias("value")).agg(F.count(F.lit(1)).alias("findings")) \
        .select(F.lit("type").alias("grouping"), "value", "findings")
    # With an even number of findings, the median lies between the two in the middle.
    middle = values_at(findings.withColumn("_all", F.lit(1)), "_all", "confidence", {"low": lambda n: F.floor((n - 1) / 2), "high": lambda n: F.floor(n / 2)})
    total = findings.agg(F.count(F.lit(1)).alias("findings"), F.avg("confidence").alias("mean_confidence"),
                         F.min("confidence").alias("min_confidence"), F.max("confidence").alias("max_confidence"))
    total = total.join(F.broadcast(middle), F.lit(True), "left") \
        .select("findings", "mean_confidence", ((F.col("low") + F.col("high")) / 2).alias("median_confidence"), "min_confidence", "max_confidence")
    parts = by_sev.unionByName(by_type, allowMissingColumns=True).unionByName(
        total.select(F.lit("total").alias("grouping"), F.lit(None).cast("string").alias("value"), "*"),
        allowMissingColumns=True)
    return parts


def top_findings(findings: DataFrame, k: int = 10, preset: str = "main") -> DataFrame:
    """The k most serious findings: severity rank then confidence (`enhanced`: confidence then time)."""
    if preset == "enhanced":
        order = [F.desc("confidence"), F.desc_nulls_last(F.coalesce("window_start", F.col("event_date").cast("timestamp_ntz")))]
    else:
        order = [F.desc("_rank"), F.desc("confidence")]
    order += [F.asc_nulls_last("type"), F.asc_nulls_last("person_id"), F.asc_nulls_last("door_id"),
              F.asc_nulls_last("event_id"), F.asc_nulls_last("event_date"), F.asc_nulls_last("window_start")]
    f = findings.withColumn("_rank", _sev())
    top = f.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).drop("_rank")


# Weights of severities in the overall risk score.
RISK_WEIGHTS = {"critical": 10, "high": 5, "medium": 2, "low": 1}
# Advice per finding type present, then per risk level.
TYPE_ADVICE = [
    ("rapid_attempts", "Review badge readers for repeated attempts and possible credential sharing"),
    ("tailgating", "Add anti-tailgating measures at doors with back-to-back entries"),
    ("repeated_failures", "Investigate people with repeated denials and review their permissions"),
    ("door_failure_spikes", "Inspect doors with high denial rates for faults or misconfigured rules"),
    ("badge_anomalies_overall", "Audit badge status: replace expired, suspended or invalid badges"),
    ("badge_anomalies_person", "Audit badge status: replace expired, suspended or invalid badges"),
    ("device_malfunctions", "Schedule maintenance for devices reporting abnormal states"),
    ("after_hours_spikes", "Review after-hours access policy and monitoring"),
]
LEVEL_ADVICE = [
    ("critical", "Escalate to the security team immediately"),
    ("high", "Prioritise investigation of high-severity findings"),
    ("medium", "Monitor the flagged people and doors closely"),
    ("low", "Continue routine monitoring"),
]


def risk_assessment(findings: DataFrame) -> DataFrame:
    """Overall risk 100·Σ(weight × confidence) ÷ 10n, a level and advice."""
    spark = findings.sparkSession
    w = F.coalesce(*[F.when(F.col("severity") == k, F.lit(v)) for k, v in RISK_WEIGHTS.items()], F.lit(0))
    a = findings.agg(F.count(F.lit(1)).alias("findings"), F.sum(w * F.col("confidence")).alias("_ws"),
                     F.collect_set("type").alias("_types"))
    score = F.coalesce(F.try_divide(100 * F.col("_ws"), 10 * F.col("findings")), F.lit(0.0)).cast("double")
    level = F.when(score >= 70, "critical").when(score >= 50, "high").when(score >= 25, "medium").otherwise("low")
    a = a.select("findings", score.alias("risk_score"), level.alias("risk_level"), "_types")
    type_advice = F.filter(F.array(*[F.when(F.array_contains("_types", t), F.lit(txt)) for t, txt in TYPE_ADVICE]),
                           lambda x: x.isNotNull())
    level_advice = F.coalesce(*[F.when(F.col("risk_level") == lv, F.lit(txt)) for lv, txt in LEVEL_ADVICE])
    return a.select("findings", "risk_score", "risk_level",
                    F.array_distinct(F.concat(F.array(level_advice), type_advice)).alias("advice"))


SECURITY_TYPES = ["rapid_attempts", "repeated_failures", "door_failure_spikes", "badge_anomalies_overall", "tailgating"]


def findings_impact(findings: DataFrame) -> DataFrame:
    """Distinct people, doors and dates affected, and an impact level from critical and security findings."""
    date = F.coalesce(F.col("event_date"), F.to_date("window_start"))
    sec = F.col("type").isin(SECURITY_TYPES)
    a = findings.agg(F.count_distinct("person_id").alias("people"), F.count_distinct("door_id").alias("doors"),
                     F.count_distinct(date).alias("dates"), E.count_where(sec & (F.col("severity") == "critical")).alias("critical"),
                     E.count_where(sec).alias("security_findings"))
    level = F.when(F.col("critical") >= 3, "severe").when(F.col("security_findings") >= 5, "significant") \
        .when(F.col("security_findings") >= 2, "moderate").otherwise("minimal")
    return a.withColumn("impact", level)


def union_findings(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
