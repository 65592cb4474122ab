"""Security and compliance operators over `ev` (and the door register).

Rates are fractions of all rows; a null result or badge status stays in the
denominator. Door-register lookups are joins on the exact `door_id`; the
register is broadcast only when the planner sees it is small (AQE), never by
an unconditional hint, because the register grows with the estate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.functions.ordering import with_previous
from badgeworks.functions.stats import with_scalars


def _level(rate: Column, high: float, medium: float, low: str = "low") -> Column:
    return F.when(rate > high, "high").when(rate > medium, "medium").otherwise(low)


def failed_access_summary(ev: DataFrame) -> DataFrame:
    """Overall denials, denial rate and a risk level."""
    t = ev.agg(F.count(F.lit(1)).alias("events"), E.count_where(E.is_denied()).alias("denials"))
    r = F.try_divide(F.col("denials"), F.col("events")).cast("double")
    return t.select("events", "denials", r.alias("rate"), F.coalesce(_level(r, 0.2, 0.1), F.lit("low")).alias("risk"))


def failure_hotspots(ev: DataFrame) -> DataFrame:
    """Top 5 (hour, day) slots and top 10 doors by denials, with distinct people."""
    d = ev.where(E.is_denied())
    slots = d.groupBy(E.hour().alias("hour"), E.weekday().alias("_wd"), E.day_name().alias("day_name")).agg(
        F.count(F.lit(1)).alias("denials"), F.count_distinct("person_id").alias("people"))
    so = [F.desc("denials"), F.asc("hour"), F.asc("_wd")]
    slots = slots.orderBy(*so).limit(5).withColumn("rank", F.row_number().over(Window.orderBy(*so)))
    doors = d.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("denials"), F.count_distinct("person_id").alias("people"))
    do = [F.desc("denials"), F.asc("door_id")]
    doors = doors.orderBy(*do).limit(10).withColumn("rank", F.row_number().over(Window.orderBy(*do)))
    cols = ["kind", "rank", "hour", "day_name", "door_id", "denials", "people"]
    return slots.select(F.lit("slot").alias("kind"), "rank", "hour", "day_name",
                        F.lit(None).cast("string").alias("door_id"), "denials", "people").select(*cols) \
        .unionByName(doors.select(F.lit("door").alias("kind"), "rank", F.lit(None).cast("int").alias("hour"),
                                  F.lit(None).cast("string").alias("day_name"), "door_id", "denials", "people"))


def repeat_offenders(ev: DataFrame) -> DataFrame:
    """People breaking a repetition rule: denials, unauthorized events, bad badges or night activity."""
    rules = F.array(
        F.when(E.is_denied(), F.lit("denials")), F.when(E.is_unauthorized(), F.lit("unauthorized")),
        F.when(E.is_bad_badge(), F.lit("bad_badge")), F.when(E.is_night(), F.lit("night")))
    m = ev.where(F.col("person_id").isNotNull()).select(
        "person_id", "door_id", "timestamp", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    g = m.groupBy("rule", "person_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("door_id").alias("doors"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    need = F.when(F.col("rule") == "night", 5).otherwise(3)
    sev = F.when(F.col("rule") == "denials", F.when(F.col("events") >= 5, "high").otherwise("medium"))
    return g.where(F.col("events") >= need).select("rule", "person_id", "events", "doors", "first_time",
                                                   "last_time", sev.alias("severity"))


def unauthorized_attempts(ev: DataFrame) -> DataFrame:
    """Unauthorized attempts per door and in total, with night and weekend counts and a level."""
    u = ev.where(E.is_unauthorized())
    per_door = u.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("person_id").alias("people"),
        F.mode(E.hour(), True).alias("modal_hour"))
    total = u.agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("person_id").alias("people"),
                  F.mode(E.hour(), True).alias("modal_hour"), E.count_where(E.is_night()).alias("night"),
                  E.count_where(E.is_weekend()).alias("weekend"))
    total = total.select(F.lit(None).cast("string").alias("door_id"), "attempts", "people", "modal_hour", "night",
                         "weekend", F.when(F.col("attempts") > 20, "high").when(F.col("attempts") > 5, "medium")
                         .otherwise("low").alias("level"))
    per_door = per_door.select("door_id", "attempts", "people", "modal_hour", F.lit(None).cast("bigint").alias("night"),
                               F.lit(None).cast("bigint").alias("weekend"), F.lit(None).cast("string").alias("level"))
    return per_door.unionByName(total)


def suspicious_timing(ev: DataFrame) -> DataFrame:
    """Night, weekend, small-hours and around-midnight counts, and rapid successions per person."""
    h = E.hour()
    t = ev.agg(E.count_where(E.is_night()).alias("night"), E.count_where(E.is_weekend()).alias("weekend"),
               E.count_where(h.between(0, 4)).alias("early"), E.count_where(h.isin(23, 0, 1)).alias("around_midnight"))
    g = with_previous(ev.select("person_id", "timestamp", "event_id"), "person_id", [])
    gap = E.micros("timestamp") - E.micros("prev_timestamp")
    rapid = g.agg(E.count_where(gap < 120_000_000).alias("rapid"))
    return t.crossJoin(rapid)


def badge_issues(ev: DataFrame) -> DataFrame:
    """Bad-badge events by status and by door (with the modal status), and the overall rate and level."""
    bad = ev.where(E.is_bad_badge())
    by_status = bad.groupBy("badge_status").agg(F.count(F.lit(1)).alias("events"))
    by_door = bad.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("events"), F.mode("badge_status", True).alias("modal_status"))
    total = ev.agg(E.count_where(E.is_bad_badge()).alias("events"), E.rate(E.is_bad_badge()).alias("rate"))
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    return by_status.select(F.lit("status").alias("grouping"), "badge_status", null_s.alias("door_id"), "events",
                            null_s.alias("modal_status"), null_d.alias("rate"), null_s.alias("level")) \
        .unionByName(by_door.select(F.lit("door").alias("grouping"), null_s.alias("badge_status"), "door_id", "events",
                                    "modal_status", null_d.alias("rate"), null_s.alias("level"))) \
        .unionByName(total.select(F.lit("total").alias("grouping"), null_s.alias("badge_status"),
                                  null_s.alias("door_id"), "events", null_s.alias("modal_status"),
                                  F.col("rate").cast("double"),
                                  F.when(F.col("rate").isNotNull(), _level(F.col("rate"), 0.15, 0.05)).alias("level")))


def device_issues(ev: DataFrame) -> DataFrame:
    """Abnormal device states: counts by status, per door count and statuses, and the overall rate."""
    iss = ev.where(E.is_device_issue())
    by_status = iss.groupBy("device_status").agg(F.count(F.lit(1)).alias("events"))
    by_door = iss.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_set("device_status")).alias("statuses"))
    total = ev.agg(E.count_where(E.is_device_issue()).alias("events"), E.rate(E.is_device_issue()).alias("rate"))
    null_s, null_d, null_a = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("array<string>")
    return by_status.select(F.lit("status").alias("grouping"), "device_status", null_s.alias("door_id"), "events",
                            null_a.alias("statuses"), null_d.alias("rate")) \
        .unionByName(by_door.select(F.lit("door").alias("grouping"), null_s.alias("device_status"), "door_id",
                                    "events", "statuses", null_d.alias("rate"))) \
        .unionByName(total.select(F.lit("total").alias("grouping"), null_s.alias("device_status"),
                                  null_s.alias("door_id"), "events", null_a.alias("statuses"),
                                  F.col("rate").cast("double")))


VIOLATION_TYPES = ["denied", "no_badge", "held_open"]


def policy_violations(ev: DataFrame, doors: DataFrame) -> DataFrame:
    """Denials, entries without a badge and doors held open (30 s < t < 9999 s), by type."""
    spark = ev.sparkSession
    held = (F.col("door_held_open_time") > 30) & (F.col("door_held_open_time") < 9999)
    kinds = F.array(F.when(E.is_denied(), F.lit("denied")),
                    F.when(F.col("entry_without_badge").eqNullSafe(True), F.lit("no_badge")),
                    F.when(F.coalesce(held, F.lit(False)), F.lit("held_open")))
    v = ev.select("door_id", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("type"))
    crit = doors.where(F.col("is_critical").eqNullSafe(True)).select("door_id").distinct() \
        .withColumn("_crit", F.lit(True))
    v = v.join(crit, "door_id", "left")
    g = v.groupBy("type").agg(F.count(F.lit(1)).alias("violations"), F.max(F.coalesce("_crit", F.lit(False))).alias("_c"))
    types = spark.createDataFrame([(t,) for t in VIOLATION_TYPES], "type string")
    n = ev.agg(F.count(F.lit(1)).alias("_n"))
    out = with_scalars(types.join(g, "type", "left"), n)
    return out.select("type", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                      F.try_divide(F.coalesce("violations", F.lit(0)), F.col("_n")).cast("double").alias("rate"),
                      F.when(F.coalesce("_c", F.lit(False)), "high").otherwise("medium").alias("severity"))


def security_score(ev: DataFrame) -> DataFrame:
    """100 − 30·denied − 25·bad badge − 15·night − 10·weekend (rates), clamped and truncated; 0 on no rows."""
    t = ev.agg(F.count(F.lit(1)).alias("_n"), E.rate(E.is_denied()).alias("denied_rate"),
               E.rate(E.is_bad_badge()).alias("bad_badge_rate"), E.rate(E.is_night()).alias("night_rate"),
               E.rate(E.is_weekend()).alias("weekend_rate"))
    raw = 100 - 30 * F.col("denied_rate") - 25 * F.col("bad_badge_rate") - 15 * F.col("night_rate") \
        - 10 * F.col("weekend_rate")
    score = F.when(F.col("_n") == 0, F.lit(0)).otherwise(
        F.floor(F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))).cast("int"))
    return t.select(score.cast("int").alias("score"), *[F.col(c).cast("double") for c in
                                                       ("denied_rate", "bad_badge_rate", "night_rate", "weekend_rate")])


def threat_summary(ev: DataFrame) -> DataFrame:
    """Triggered threat indicators with severities and an overall level."""
    t = ev.agg(E.rate(E.is_denied()).alias("d"), E.rate(E.is_night()).alias("n"), E.rate(E.is_bad_badge()).alias("b"))
    threats = F.array(
        F.when(F.col("d") > 0.15, F.struct(F.lit("high_denial").alias("threat"),
                                           F.when(F.col("d") > 0.25, "high").otherwise("medium").alias("severity"),
                                           F.col("d").alias("rate"))),
        F.when(F.col("n") > 0.1, F.struct(F.lit("night_activity").alias("threat"), F.lit("medium").alias("severity"),
                                          F.col("n").alias("rate"))),
        F.when(F.col("b") > 0.05, F.struct(F.lit("badge_problems").alias("threat"),
                                           F.when(F.col("b") > 0.15, "high").otherwise("medium").alias("severity"),
                                           F.col("b").alias("rate"))))
    t = t.withColumn("_t", F.filter(threats, lambda x: x.isNotNull()))
    highs = F.size(F.filter("_t", lambda x: x["severity"] == "high"))
    overall = F.when(highs >= 2, "critical").when(highs == 1, "high").when(F.size("_t") > 0, "medium").otherwise("low")
    t = t.withColumn("overall", overall)
    empty = F.array(F.struct(F.lit(None).cast("string").alias("threat"), F.lit(None).cast("string").alias("severity"),
                             F.lit(None).cast("double").alias("rate")))
    return t.select(F.explode(F.when(F.size("_t") > 0, F.col("_t")).otherwise(empty)).alias("x"), "overall") \
        .select("x.threat", "x.severity", F.col("x.rate").cast("double").alias("rate"), "overall")


def _window(ev: DataFrame, as_of: str, hours: int) -> DataFrame:
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    return ev.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def alert_columns(df: DataFrame) -> list[Column]:
    """Alert measures of a group of events, shared by the batch and live versions."""
    n = F.count(F.lit(1))
    return [n.alias("events"),
            F.try_divide(E.count_where(E.is_denied()), n).cast("double").alias("denied_rate"),
            F.try_divide(E.count_where(F.col("badge_status").eqNullSafe("Invalid")), n).cast("double")
            .alias("invalid_rate"),
            E.count_where(E.is_device_issue()).alias("device_issues")]


def security_alerts(ev: DataFrame, as_of: str = "2024-04-01 00:00:00", hours: int = 24) -> DataFrame:
    """Recent-window alerts: denial rate, invalid-badge rate and device issues."""
    a = _window(ev, as_of, hours).agg(*alert_columns(ev))
    return a.select("events", "denied_rate", F.coalesce(F.col("denied_rate") > 0.1, F.lit(False)).alias("denied_alert"),
                    "invalid_rate", F.coalesce(F.col("invalid_rate") > 0.05, F.lit(False)).alias("invalid_alert"),
                    "device_issues")


def layer_metrics(ev: DataFrame, doors: DataFrame) -> DataFrame:
    """Traffic, success, people and denials per security layer of doors."""
    spark = ev.sparkSession
    layers = spark.createDataFrame([(n, w) for n, w in E.LAYER_WEIGHTS], "layer string, weight int")
    door_layer = doors.where(F.col("layer").isin([n for n, _ in E.LAYER_WEIGHTS])).select("door_id", "layer")
    ndoors = door_layer.groupBy("layer").agg(F.count(F.lit(1)).alias("doors"))
    lev = ev.join(door_layer, "door_id")
    g = lev.groupBy("layer").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("person_id").alias("people"),
                                 E.count_where(E.is_denied()).alias("denials"),
                                 E.count_where(E.is_granted()).alias("granted"))
    t = layers.join(ndoors, "layer", "left").join(g, "layer", "left").fillna(0, ["doors", "events", "people", "denials",
                                                                              "granted"])
    pct = F.when(F.col("doors") == 0, F.lit(100.0)).when(F.col("events") == 0, F.lit(0.0)) \
        .otherwise(100.0 * F.col("granted") / F.col("events"))
    return t.select("layer", F.col("doors").cast("bigint"), F.col("events").cast("bigint"),
                    F.col("people").cast("bigint"), F.col("denials").cast("bigint"), pct.alias("success_pct"), "weight")


def layer_score(metrics: DataFrame) -> DataFrame:
    """Weighted success of active layers and a grade."""
    active = F.col("events") > 0
    a = metrics.agg(F.sum(F.when(active, F.col("weight") * F.col("success_pct"))).alias("_num"),
                    F.sum(F.when(active, F.col("weight"))).alias("_den"))
    score = F.coalesce(F.try_divide(F.col("_num"), F.col("_den")), F.lit(100.0)).cast("double")
    grade = F.when(score >= 95, "Excellent").when(score >= 90, "Good").when(score >= 80, "Fair").otherwise("Poor")
    return a.select(score.alias("score"), grade.alias("grade"))


def _pcts(ev_group_cols: list) -> list[Column]:
    return [(100 * E.rate(E.is_denied())).alias("denied_pct"), (100 * E.rate(E.is_off_hours())).alias("off_hours_pct"),
            (100 * E.rate(E.is_weekend())).alias("weekend_pct")]


def risk_gauge(ev: DataFrame) -> DataFrame:
    """Risk from denial, off-hours and weekend percentages, overall and per date."""
    total = 2 * F.col("denied_pct") + 0.5 * F.col("off_hours_pct") + 0.3 * F.col("weekend_pct")
    risk = F.when(total.isNotNull(), F.least(F.lit(100.0), total))
    overall = ev.agg(*_pcts([])).select(F.lit("overall").alias("scope"), F.lit(None).cast("date").alias("event_date"),
                                        "denied_pct", "off_hours_pct", "weekend_pct")
    daily = ev.groupBy(E.event_date().alias("event_date")).agg(*_pcts([])) \
        .select(F.lit("daily").alias("scope"), "event_date", "denied_pct", "off_hours_pct", "weekend_pct")
    return overall.unionByName(daily).withColumn("risk", risk)


COMPLIANCE_METRICS = ["success", "business_hours", "valid_badge"]


def compliance(ev: DataFrame) -> DataFrame:
    """Success, business-hours and valid-badge percentages, overall and per date, with bands."""
    ms = [(100 * E.rate(E.is_granted())).alias("success"), (100 * E.rate(E.is_business())).alias("business_hours"),
          (100 * E.rate(F.col("badge_status").eqNullSafe("Valid"))).alias("valid_badge")]
    overall = ev.agg(*ms).select(F.lit("overall").alias("scope"), F.lit(None).cast("date").alias("event_date"),
                                 *COMPLIANCE_METRICS)
    daily = ev.groupBy(E.event_date().alias("event_date")).agg(*ms).select(F.lit("daily").alias("scope"), "event_date",
                                                                         *COMPLIANCE_METRICS)
    both = overall.unionByName(daily)
    long = both.select("scope", "event_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("pct")) for m in COMPLIANCE_METRICS
    ])).alias("m")).select("scope", "event_date", "m.metric", "m.pct")
    band = F.when(F.col("pct") >= 90, "good").when(F.col("pct") >= 80, "fair").otherwise("poor")
    return long.withColumn("band", band)


def clearance_breaches(ev: DataFrame, people: DataFrame, doors: DataFrame) -> DataFrame:
    """Granted entries whose person has less clearance than the door asks for.

    A missing clearance counts as 1, and of several register rows of a person the highest counts.
    Events of people or doors that are not registered are left out.
    """
    cleared = people.groupBy("person_id").agg(F.max(F.coalesce("clearance_level", F.lit(1))).alias("clearance_level"))
    needed = doors.select("door_id", F.coalesce("required_clearance", F.lit(1)).alias("required_clearance"))
    return ev.where(F.col("access_result") == "Granted").select("event_id", "timestamp", "person_id", "door_id") \
        .join(cleared, "person_id").join(needed, "door_id").where("clearance_level < required_clearance") \
        .select("event_id", "timestamp", "person_id", "door_id", "clearance_level", "required_clearance")
