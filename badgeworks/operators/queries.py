"""Queries and summaries over the canonical event table `ev`.

Per-entity results drop null keys; totals keep every row. Every aggregate is a
`groupBy` (partial aggregation before the shuffle, so a hot door or person is
combined map-side); population statistics are one-row frames broadcast back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.functions.stats import quantiles, with_scalars

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def span_days(first: str = "first_time", last: str = "last_time"):
    """Whole days elapsed from first to last (floor of microseconds)."""
    return F.floor((E.micros(last) - E.micros(first)) / F.lit(DAY_US)).cast("bigint")


def counts_by(ev: DataFrame, key: str, name: str = "events") -> DataFrame:
    """Rows per non-null key."""
    return ev.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_key(ev: DataFrame, key: str, alias: str) -> DataFrame:
    """One row: the key with most rows, ties to the smaller key (null when none)."""
    return counts_by(ev, key, "_c").agg(E.top_by_count(key, "_c").alias(alias))


def filter_events(ev: DataFrame, start=None, end=None, person: str | None = None, door: str | None = None,
                  result: str | None = None, limit: int = 10000) -> DataFrame:
    """Rows meeting every given predicate (inclusive bounds), newest first, at most `limit`."""
    conds = []
    if start is not None:
        conds.append(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        conds.append(F.col("timestamp") <= F.lit(end).cast("timestamp_ntz"))
    if person is not None:
        conds.append(F.col("person_id") == person)
    if door is not None:
        conds.append(F.col("door_id") == door)
    if result is not None:
        conds.append(F.col("access_result") == result)
    out = ev.where(reduce(lambda a, b: a & b, conds)) if conds else ev
    return out.orderBy(F.desc("timestamp"), F.asc("event_id")).limit(limit) \
        .select("event_id", "timestamp", "person_id", "door_id", "access_result", "badge_status")


def find_people(people: DataFrame, department: str | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    """One page of the people register, optionally of one department (exact match)."""
    df = people if department is None else people.where(F.col("department") == department)
    return df.orderBy(F.asc_nulls_last("person_id"), F.asc_nulls_last("name"), F.asc_nulls_last("created_at")) \
        .offset(offset).limit(limit) \
        .select("person_id", "name", "department", "clearance_level", "is_visitor", "created_at")


def find_doors(doors: DataFrame, door_id: str | None = None, facility_id: str | None = None,
               critical: bool | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    """One page of the door register by id, facility or criticality."""
    d = doors
    if door_id is not None:
        d = d.where(F.col("door_id") == door_id)
    if facility_id is not None:
        d = d.where(F.col("facility_id") == facility_id)
    if critical is not None:
        d = d.where(F.col("is_critical").eqNullSafe(critical))
    return d.orderBy(F.asc_nulls_last("door_id")).offset(offset).limit(limit)


def _totals(ev: DataFrame) -> DataFrame:
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        E.count_where(E.is_granted()).alias("granted"),
        E.count_where(E.is_denied()).alias("denied"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def _distinct_count(ev: DataFrame, expr, alias: str) -> DataFrame:
    return ev.select(expr.alias("_k")).where(F.col("_k").isNotNull()).distinct().agg(F.count(F.lit(1)).alias(alias))


def event_summary(ev: DataFrame) -> DataFrame:
    """Headline totals: counts, distinct entities, rates, time range, busiest person and door."""
    ev = ev.select("timestamp", "person_id", "door_id", "access_result")
    persons = counts_by(ev, "person_id", "_c").agg(
        F.count(F.lit(1)).alias("people"), E.top_by_count("person_id", "_c").alias("top_person"))
    doors = counts_by(ev, "door_id", "_c").agg(
        F.count(F.lit(1)).alias("doors"), E.top_by_count("door_id", "_c").alias("top_door"))
    days = _distinct_count(ev, E.event_date(), "days")
    t = _totals(ev).crossJoin(persons).crossJoin(doors).crossJoin(days)
    elapsed_h = (E.micros("last_time") - E.micros("first_time")) / F.lit(float(HOUR_US))
    return t.select(
        "events", "people", "doors", "days", "granted", "denied",
        (F.col("events") - F.col("granted")).alias("not_granted"),
        F.try_divide(F.col("granted"), F.col("events")).cast("double").alias("success_rate"),
        F.try_divide(F.col("denied"), F.col("events")).cast("double").alias("denied_rate"),
        "first_time", "last_time", span_days().alias("span_days"),
        F.try_divide(F.col("events").cast("double"), F.when(elapsed_h > 0, elapsed_h)).alias("events_per_hour"),
        "top_person", "top_door",
    )


def _cards(s):
    return [
        F.when(s.isNotNull(), F.least(F.lit(100.0), s * 100 + 20)).alias("score"),
        F.when(s > 0.9, "Low").when(s > 0.7, "Medium").when(s.isNotNull(), "High").alias("risk_level"),
    ]


def dashboard_summary(ev: DataFrame) -> DataFrame:
    """Dashboard headline: totals, busiest person and door, score and risk cards."""
    s = event_summary(ev)
    nonempty = F.col("events") > 0
    rate = F.col("success_rate")
    return s.select(
        "events",
        F.when(nonempty, F.col("people")).alias("people"), F.when(nonempty, F.col("doors")).alias("doors"),
        F.when(nonempty, F.col("granted")).alias("granted"), F.when(nonempty, F.col("denied")).alias("denied"),
        "success_rate", "first_time", "last_time", "top_person", "top_door", *_cards(rate))


def headline_cards(ev: DataFrame) -> DataFrame:
    """Score, risk, threat and behaviour cards from the overall success rate."""
    t = ev.agg(F.count(F.lit(1)).alias("_n"), E.count_where(E.is_granted()).alias("_g"))
    people = _distinct_count(ev, F.col("person_id"), "_p")
    s = F.try_divide(F.col("_g"), F.col("_n")).cast("double")
    return t.crossJoin(people).select(
        s.alias("success_rate"), *_cards(s),
        F.when(s < 0.5, "Critical").when(s < 0.8, "Warning").when(s.isNotNull(), "Normal").alias("threat_level"),
        F.when(s > 0.8, "Normal").when(s.isNotNull(), "Unusual").alias("behavior"),
        F.coalesce(F.try_divide(F.col("_n").cast("double"), F.col("_p")), F.lit(0.0)).alias("events_per_person"),
    )


def hourly_distribution(ev: DataFrame) -> DataFrame:
    """Events, granted and success rate per hour of day with events."""
    return ev.groupBy(E.hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        E.rate(E.is_granted()).alias("success_rate"))


def daily_metrics(ev: DataFrame) -> DataFrame:
    """Per date: events, granted, not granted, distinct people and doors, success rate."""
    daily = ev.groupBy(E.event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        F.count_distinct("person_id").alias("people"), F.count_distinct("door_id").alias("doors"))
    return daily.select("event_date", "events", "granted", (F.col("events") - F.col("granted")).alias("not_granted"),
                        "people", "doors", F.try_divide(F.col("granted"), F.col("events")).cast("double").alias("success_rate"))


def person_stats(ev: DataFrame) -> DataFrame:
    """Per person: counts, doors, time range, success, modal hour and day, active flag."""
    p = ev.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        E.count_where(E.is_denied()).alias("denied"), F.count_distinct("door_id").alias("doors"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.mode(E.hour(), True).alias("modal_hour"), F.mode(E.day_name(), True).alias("modal_day"))
    return p.select(
        "person_id", "events", "granted", "denied", (F.col("events") - F.col("granted")).alias("not_granted"),
        "doors", "first_time", "last_time", span_days().alias("span_days"),
        (F.col("granted") / F.col("events")).cast("double").alias("success_rate"),
        "modal_hour", "modal_day", (F.col("events") >= 3).alias("active"))


def door_stats(ev: DataFrame) -> DataFrame:
    """Per door: counts, people, success, peak hour, time range, active flag."""
    d = ev.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        E.count_where(E.is_denied()).alias("denied"), F.count_distinct("person_id").alias("people"),
        F.mode(E.hour(), True).alias("peak_hour"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return d.select("door_id", "events", "granted", "denied", "people",
                    (F.col("granted") / F.col("events")).cast("double").alias("success_rate"),
                    "peak_hour", "first_time", "last_time", (F.col("events") >= 3).alias("active"))


def _ranked_top(counts: DataFrame, key: str, k: int, kind: str) -> DataFrame:
    top = counts.orderBy(F.desc("events"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc(key))  # over at most k rows
    return top.select(F.lit(kind).alias("kind"), F.row_number().over(w).alias("rank"),
                      F.col(key).alias("id"), "events")


def top_entities(ev: DataFrame, k: int = 10) -> DataFrame:
    """Busiest people and doors, ranks 1..k each."""
    return _ranked_top(counts_by(ev, "person_id"), "person_id", k, "person") \
        .unionByName(_ranked_top(counts_by(ev, "door_id"), "door_id", k, "door"))


def result_breakdown(ev: DataFrame) -> DataFrame:
    """Count, share and success by result, day name and month, with the modal value marked."""
    dims = F.array(
        F.struct(F.lit("result").alias("dimension"), F.col("access_result").alias("value")),
        F.struct(F.lit("day").alias("dimension"), E.day_name().alias("value")),
        F.struct(F.lit("month").alias("dimension"), F.month("timestamp").cast("string").alias("value")))
    cells = ev.select(F.explode(dims).alias("d"), E.is_granted().alias("g")).select("d.*", "g")
    g = cells.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("g").alias("granted"))
    total = ev.agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("dimension")  # a handful of groups per dimension
    g = with_scalars(g, total).withColumn(
        "_mode", F.min_by(F.col("value"), F.struct(-F.col("events"), F.col("value"))).over(w))
    return g.select("dimension", "value", "events",
                    (F.col("events") / F.col("_total")).cast("double").alias("share"),
                    (F.col("granted") / F.col("events")).cast("double").alias("success_rate"),
                    (F.col("value") == F.col("_mode")).alias("is_mode"))


def activity_heatmap(ev: DataFrame) -> DataFrame:
    """Zero-filled counts for weekday × hour (168 cells) and weekday/weekend × hour (48 cells)."""
    spark = ev.sparkSession
    by_cell = ev.groupBy(E.weekday().alias("wd"), E.hour().alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    cells = spark.range(7).select(F.col("id").cast("int").alias("wd")).crossJoin(
        spark.range(24).select(F.col("id").cast("int").alias("hour")))
    grid = cells.join(by_cell, ["wd", "hour"], "left").fillna(0, ["events"])
    names = F.array(*[F.lit(n) for n in E.DAY_NAMES])
    weekday_grid = grid.select(F.lit("weekday").alias("grid"), F.element_at(names, F.col("wd") + 1).alias("row_label"),
                               "hour", "events")
    daytype = grid.groupBy(F.when(F.col("wd") >= 5, "Weekend").otherwise("Weekday").alias("row_label"), "hour") \
        .agg(F.sum("events").alias("events"))
    return weekday_grid.unionByName(daytype.select(F.lit("daytype").alias("grid"), "row_label", "hour",
                                                   F.col("events").cast("bigint").alias("events")))


def person_door_matrix(ev: DataFrame) -> DataFrame:
    """Per (person, door) pair: events, success rate, first and last time."""
    return ev.where(F.col("person_id").isNotNull() & F.col("door_id").isNotNull()) \
        .groupBy("person_id", "door_id").agg(
            F.count(F.lit(1)).alias("events"), E.rate(E.is_granted()).alias("success_rate"),
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def person_door_summary(ev: DataFrame) -> DataFrame:
    """Pairs, mean and median events per pair, the 0.9 quantile and pairs above it."""
    pairs = person_door_matrix(ev).select("events")
    q = quantiles(pairs, "events", {"median_events": 0.5, "p90": 0.9})
    agg = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.avg("events").alias("mean_events"))
    above = with_scalars(pairs, q).agg(F.count_if(F.col("events") > F.col("p90")).alias("above_p90"))
    return agg.crossJoin(q).crossJoin(above).select("pairs", "mean_events", "median_events", "p90", "above_p90")


def _describe(values: DataFrame, metric: str) -> DataFrame:
    q = quantiles(values, "v", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    a = values.agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
                   F.min("v").cast("double").alias("min"), F.max("v").cast("double").alias("max"))
    return a.crossJoin(q).select(F.lit(metric).alias("metric"), "count", "mean", "sd", "min", "q25", "median",
                                 "q75", "max")


def describe_metric(ev: DataFrame) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of events per person, per door and per day."""
    person = counts_by(ev, "person_id", "v").select("v")
    door = counts_by(ev, "door_id", "v").select("v")
    day = ev.groupBy(E.event_date()).agg(F.count(F.lit(1)).alias("v")).select("v")
    return _describe(person, "person_events").unionByName(_describe(door, "door_events")) \
        .unionByName(_describe(day, "daily_events"))


def _success_band(s):
    return F.when(s > 0.95, "high").when(s < 0.7, "problematic")


def classify_people(ev: DataFrame) -> DataFrame:
    """Activity tier by count quantiles, door spread and success band per person."""
    p = ev.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        F.count_distinct("door_id").alias("doors"))
    q = quantiles(p, "events", {"q80": 0.8, "q20": 0.2})
    s = F.round(F.col("granted") / F.col("events"), 3)
    return with_scalars(p, q).select(
        "person_id", "events",
        F.when(F.col("events") >= F.col("q80"), "power").when(F.col("events") >= F.col("q20"), "regular")
        .otherwise("occasional").alias("activity"),
        F.when(F.col("doors") == 1, "single").when(F.col("doors") > 3, "multi").alias("door_class"),
        s.alias("success"), _success_band(s).alias("success_class"))


def classify_doors(ev: DataFrame) -> DataFrame:
    """Traffic tier, success band and popularity per door."""
    d = ev.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        F.count_distinct("person_id").alias("people"))
    q = quantiles(d, "events", {"q80": 0.8, "q20": 0.2}).crossJoin(
        quantiles(d, "people", {"p80": 0.8}))
    s = F.round(F.col("granted") / F.col("events"), 3)
    return with_scalars(d, q).select(
        "door_id", "events",
        F.when(F.col("events") >= F.col("q80"), "high").when(F.col("events") >= F.col("q20"), "medium")
        .otherwise("low").alias("traffic"),
        s.alias("success"), _success_band(s).alias("success_class"), "people",
        (F.col("people") > F.col("p80")).alias("popular"))


def low_success(ev: DataFrame, below: float = 0.5) -> DataFrame:
    """People and doors whose success rate is strictly below `below`."""
    parts = []
    for kind, key in (("person", "person_id"), ("door", "door_id")):
        g = ev.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("events"), E.rate(E.is_granted()).alias("success_rate"))
        parts.append(g.where(F.col("success_rate") < below).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "events", "success_rate"))
    return parts[0].unionByName(parts[1])


def activity_histogram(ev: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of events per person; all bins returned."""
    spark = ev.sparkSession
    counts = counts_by(ev, "person_id", "c")
    stats = counts.agg(F.min("c").cast("double").alias("lo"), F.max("c").cast("double").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = with_scalars(counts, stats).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.lit(bins), F.expr(f"cast((c - cast(lo as bigint)) * {bins} div cast(hi - lo as bigint) as int)") + 1)).alias("bin"))
    per_bin = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("people"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return spine.join(per_bin, "bin", "left").select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("people"), F.lit(0)).cast("bigint").alias("people"))


def look_up_doors(doors: DataFrame, facility_id: str) -> DataFrame:
    """Doors of the facility (lookup `facility`) and critical doors anywhere (lookup `critical`)."""
    kinds = F.filter(F.array(F.when(F.col("facility_id") == facility_id, F.lit("facility")), F.when(F.col("is_critical"), F.lit("critical"))),
                     lambda x: x.isNotNull())
    return doors.select(F.explode(kinds).alias("lookup"), "door_id", "door_name", "facility_id", "floor", "door_type",
                        "required_clearance", "is_critical", "is_active")
