"""Per-person behaviour operators: profiles, preferences, risk, segments,
sessions and distribution tests.

Most results derive from three reductions of `ev`: person, person-day and
person-hour (or person-door) counts. The finer ones are bounded by 24 hours,
7 days or the door count per person, so per-person arrays built from them stay
small however many events a person has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.functions.ordering import sessionized
from badgeworks.functions.stats import LOG2_7, LOG2_24, ks_pvalue, quantiles, with_scalars
from badgeworks.operators.queries import span_days
from badgeworks.session import checkpoint_dir

PERSON = "person_id"
SEGMENTS = ["irregular", "occasional", "power", "regular", "security_risk"]


def _persons(ev: DataFrame) -> DataFrame:
    return ev.where(F.col(PERSON).isNotNull())


def person_daily_cv(ev: DataFrame) -> DataFrame:
    """Per person: active dates and cv (sample sd ÷ mean) of counts per active date."""
    pd_ = _persons(ev).groupBy(PERSON, E.event_date().alias("d")).agg(F.count(F.lit(1)).alias("c"))
    return pd_.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.try_divide(F.stddev_samp("c"), F.avg("c")).alias("daily_cv"))


def _person_base(ev: DataFrame) -> DataFrame:
    p = _persons(ev)
    h = E.hour()
    return p.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        E.count_where(E.is_denied()).alias("denied"), F.count_distinct("door_id").alias("doors"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        E.count_where(E.is_off_hours()).alias("off_hours"), E.count_where(E.is_weekend()).alias("weekend"),
        E.count_where(E.is_business()).alias("business"), E.count_where(E.is_bad_badge()).alias("bad"),
        E.count_where(E.is_night()).alias("night"),
        F.stddev_samp(h).alias("hour_sd"), F.count_distinct(h).alias("hours"))


def person_profiles(ev: DataFrame) -> DataFrame:
    """Volume, span, rates, off-hours and weekend counts and day-to-day consistency."""
    b = _person_base(ev).join(person_daily_cv(ev), PERSON)
    span = span_days()
    return b.select(
        PERSON, "events", "granted", "denied", "doors", "first_time", "last_time", span.alias("span_days"),
        (F.col("granted") / F.col("events")).cast("double").alias("success_rate"),
        (F.col("events") / F.greatest(span, F.lit(1))).cast("double").alias("events_per_day"),
        (F.col("events") / (span + 1)).cast("double").alias("frequency"),
        "off_hours", "weekend",
        F.when(F.col("active_days") > 1, 1 - F.col("daily_cv")).alias("consistency"))


def _ranked(values: DataFrame, key: str, value: str, count: str = "c") -> DataFrame:
    """Per key: entries sorted by count descending, then value ascending."""
    return values.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct((-F.col(count)).alias("nc"), F.col(value).alias("v")))).alias("r"))


def time_preferences(ev: DataFrame) -> DataFrame:
    """Modal and top hours and days, hour spread and regularity."""
    p = _persons(ev)
    ph = p.groupBy(PERSON, E.hour().alias("h")).agg(F.count(F.lit(1)).alias("c"))
    pdn = p.groupBy(PERSON, E.day_name().alias("dn")).agg(F.count(F.lit(1)).alias("c"))
    hr = _ranked(ph, PERSON, "h").withColumnRenamed("r", "rh")
    dr = _ranked(pdn, PERSON, "dn").withColumnRenamed("r", "rd")
    sd = p.groupBy(PERSON).agg(F.stddev_samp(E.hour()).alias("hour_sd"))
    cv = person_daily_cv(ev)

    def modal(col: str) -> Column:
        top = F.col(col)[0]["nc"]
        return F.transform(F.filter(F.col(col), lambda s: s["nc"] == top), lambda s: s["v"])

    def firsts(col: str, k: int) -> Column:
        return F.transform(F.slice(F.col(col), 1, k), lambda s: s["v"])

    out = hr.join(dr, PERSON).join(sd, PERSON).join(cv, PERSON)
    return out.select(
        PERSON, modal("rh").cast("array<int>").alias("modal_hours"), modal("rd").alias("modal_days"),
        firsts("rh", 3).cast("array<int>").alias("top_hours"), firsts("rd", 2).alias("top_days"),
        "hour_sd",
        F.when(F.col("active_days") >= 2, 1 / (1 + F.col("daily_cv"))).otherwise(F.lit(0.0)).alias("regularity"))


def door_preferences(ev: DataFrame) -> DataFrame:
    """Door counts, top 3 doors, top-door share, entropy in bits and Herfindahl index."""
    pdc = _persons(ev).where(F.col("door_id").isNotNull()) \
        .groupBy(PERSON, "door_id").agg(F.count(F.lit(1)).alias("c"))
    tot = F.sum("c").over(Window.partitionBy(PERSON))
    pdc = pdc.withColumn("p", F.col("c") / tot)
    g = pdc.groupBy(PERSON).agg(
        F.map_from_entries(F.collect_list(F.struct("door_id", "c"))).alias("door_counts"),
        F.array_sort(F.collect_list(F.struct((-F.col("c")).alias("nc"), F.col("door_id").alias("v")))).alias("r"),
        F.max("p").alias("top_share"), F.sum(-F.col("p") * F.log2("p")).alias("entropy"),
        F.sum(F.col("p") * F.col("p")).alias("herfindahl"))
    return g.select(PERSON, "door_counts", F.transform(F.slice("r", 1, 3), lambda s: s["v"]).alias("top_doors"),
                    "top_share", "entropy", "herfindahl")


def person_failures(ev: DataFrame) -> DataFrame:
    """Denials per person by hour and by door; flag when all are at one door."""
    d = _persons(ev).where(E.is_denied())
    by_hour = d.groupBy(PERSON, E.hour().alias("h")).agg(F.count(F.lit(1)).alias("c")) \
        .groupBy(PERSON).agg(F.sum("c").alias("denials"),
                             F.map_from_entries(F.collect_list(F.struct("h", "c"))).alias("by_hour"))
    by_door = d.groupBy(PERSON, "door_id").agg(F.count(F.lit(1)).alias("c")).groupBy(PERSON).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("door_id").isNotNull(), F.struct("door_id", "c"))))
        .alias("by_door"),
        F.count(F.lit(1)).alias("_groups"), F.max(F.col("door_id").isNull().cast("int")).alias("_has_null"))
    out = by_hour.join(by_door, PERSON)
    return out.select(PERSON, F.col("denials").cast("bigint"), "by_hour",
                      F.col("by_door").cast("map<string,bigint>").alias("by_door"),
                      ((F.col("_groups") == 1) & (F.col("_has_null") == 0)).alias("single_door"))


def _population_rates(ev: DataFrame) -> DataFrame:
    return ev.agg(E.rate(E.is_off_hours()).alias("pop_off"), E.rate(E.is_weekend()).alias("pop_weekend"),
                  E.rate(E.is_denied()).alias("pop_denied"))


def person_risk(ev: DataFrame) -> DataFrame:
    """Risk score from denial, off-hours and bad-badge rates, boosted when far above the population."""
    b = _person_base(ev)
    n = F.col("events")
    b = b.select(PERSON, "events", (F.col("denied") / n).alias("denied_rate"), (F.col("off_hours") / n).alias("off_rate"),
                 (F.col("bad") / n).alias("bad_rate"), (F.col("weekend") / n).alias("weekend_rate"))
    b = with_scalars(b, _population_rates(ev))
    boost = F.when((F.col("off_rate") > 3 * F.col("pop_off")) | (F.col("weekend_rate") > 3 * F.col("pop_weekend")),
                   10.0).otherwise(0.0)
    score = 40 * F.col("denied_rate") + 20 * F.col("off_rate") + 30 * F.col("bad_rate") + boost
    level = F.when(score >= 70, "high").when(score >= 40, "medium").when(score >= 20, "low").otherwise("minimal")
    return b.select(PERSON, "events", "denied_rate", "off_rate", "bad_rate", "weekend_rate",
                    score.alias("score"), level.alias("level"))


def _regular(n: Column, hour_sd: Column, cv: Column, days: Column) -> Column:
    return (n >= 3) & F.coalesce(hour_sd < 4, F.lit(False)) & (F.coalesce(cv < 1, F.lit(False)) | (days == 1))


def behavior_type(ev: DataFrame) -> DataFrame:
    """Behaviour type from relative volume and regularity, with a confidence."""
    b = _person_base(ev).join(person_daily_cv(ev), PERSON)
    hist = b.groupBy("events").agg(F.count(F.lit(1)).alias("m"))
    w = Window.orderBy("events").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # count histogram
    hist = hist.withColumn("cum", F.sum("m").over(w)).withColumn("tot", F.sum("m").over(Window.partitionBy(F.lit(1))))
    b = b.join(hist.select("events", (F.col("cum") / F.col("tot")).alias("share")), "events")
    regular = _regular(F.col("events"), F.col("hour_sd"), F.col("daily_cv"), F.col("active_days"))
    share = F.col("share")
    typ = F.when(share >= 0.9, "power").when(share >= 0.7, F.when(regular, "regular").otherwise("irregular")) \
        .when(share >= 0.3, "moderate").otherwise("occasional")
    c2 = F.when(F.col("active_days") == 1, F.lit(0.5)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("daily_cv"))))
    conf = (F.least(F.lit(1.0), F.col("events") / 50.0) + c2) / 2
    return b.select(PERSON, "events", share.cast("double").alias("share"), regular.alias("regular"),
                    typ.alias("type"), conf.alias("confidence"))


def _segments(ev: DataFrame) -> DataFrame:
    b = _person_base(ev).join(person_daily_cv(ev), PERSON)
    q = quantiles(b, "events", {"q80": 0.8, "q20": 0.2})
    b = with_scalars(b, q)
    success = F.col("granted") / F.col("events")
    regular = _regular(F.col("events"), F.col("hour_sd"), F.col("daily_cv"), F.col("active_days"))
    seg = F.when(F.col("events") >= F.col("q80"), F.when(success > 0.9, "power").otherwise("security_risk")) \
        .when(F.col("events") >= F.col("q20"), F.when(regular, "regular").otherwise("irregular")) \
        .otherwise("occasional")
    return b.select(PERSON, "events", success.cast("double").alias("success"), seg.alias("segment"),
                    F.col("granted").alias("_granted"))


def segment_people(ev: DataFrame) -> DataFrame:
    """Power, security-risk, regular, irregular and occasional users."""
    return _segments(ev).drop("_granted")


def segment_summary(ev: DataFrame) -> DataFrame:
    """People, events, success and share per segment, the dominant one and how evenly people spread."""
    spark = ev.sparkSession
    s = _segments(ev)
    g = s.groupBy("segment").agg(F.count(F.lit(1)).alias("people"), F.sum("events").alias("events"),
                                 F.sum("_granted").alias("granted"))
    names = spark.createDataFrame([(n,) for n in SEGMENTS], "segment string")
    t = names.join(g, "segment", "left").fillna(0, ["people", "events", "granted"])
    w = Window.partitionBy(F.lit(1))  # five rows
    total = F.sum("people").over(w)
    t = t.withColumn("share", F.try_divide(F.col("people").cast("double"), total))
    h = F.sum(F.when(F.col("people") > 0, -F.col("share") * F.log2("share"))).over(w) / math.log2(5)
    dom = F.min_by("segment", F.struct(-F.col("people"), F.col("segment"))).over(w)
    dist = F.when(h > 0.8, "well_distributed").when(h > 0.5, "moderately_distributed").otherwise("concentrated")
    return t.select(
        "segment", F.col("people").cast("bigint"), F.col("events").cast("bigint"),
        F.try_divide(F.col("events").cast("double"), F.col("people")).alias("mean_events"),
        F.try_divide(F.col("granted").cast("double"), F.col("events")).alias("success"),
        "share", (F.col("segment") == dom).alias("dominant"), dist.alias("distribution"))


FEATURES = ["events", "doors", "hour_sd", "weekend_rate", "business_rate", "success_rate", "events_per_door",
            "hour_regularity"]


def person_features(ev: DataFrame) -> DataFrame:
    """Numeric feature vector per person; every null becomes 0."""
    b = _person_base(ev)
    n = F.col("events")
    out = b.select(PERSON, n.cast("double").alias("events"), F.col("doors").cast("double").alias("doors"), "hour_sd",
                   (F.col("weekend") / n).alias("weekend_rate"), (F.col("business") / n).alias("business_rate"),
                   (F.col("granted") / n).alias("success_rate"),
                   F.try_divide(n.cast("double"), F.col("doors")).alias("events_per_door"),
                   (1 - F.col("hour_sd") / 12).alias("hour_regularity"))
    return out.select(PERSON, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def sessionize(ev: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions per person split at gaps strictly longer than `gap_minutes`.

    The previous event and the running session count come from the
    (person, date)-partitioned helpers, so a very active person is split by day.
    """
    rows = session_events(ev, gap_minutes)
    return rows.groupBy(PERSON, F.col("run").cast("int").alias("session_number")).agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("door_id").alias("doors"))


def session_events(ev: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Events of non-null persons with `run` (their session number) and `run_has_door`
    (running count of the person's events with a door)."""
    rows = _persons(ev).select(PERSON, "timestamp", "event_id", "door_id") \
        .withColumn("has_door", F.col("door_id").isNotNull())
    return sessionized(rows, PERSON, int(gap_minutes * 60e6), counted=("has_door",))


def common_sequences(ev: DataFrame, k: int = 10) -> DataFrame:
    """Most common whole-session door paths (sessions with at least 2 events).

    Paths are compared by an order-sensitive fingerprint summed per session
    (two independent 64-bit position hashes plus the length), which combines
    map-side, so a very long session never becomes one array; only the
    winning paths are materialised. The sessionised rows feed several
    branches and are checkpointed once.
    """
    checkpoint_dir(ev.sparkSession)
    rows = session_events(ev).select(PERSON, "door_id", F.col("run").alias("sess"), "run_has_door", "has_door") \
        .checkpoint(eager=True)
    sess = rows.groupBy(PERSON, "sess").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col("run_has_door") - F.col("has_door").cast("long")).alias("_b"))
    doors = rows.where("has_door").join(sess.select(PERSON, "sess", "_b"), [PERSON, "sess"]) \
        .withColumn("pos", F.col("run_has_door") - F.col("_b") - 1)
    h1, h2 = (F.xxhash64(F.lit(seed), F.col("door_id"), F.col("pos")).cast("decimal(20,0)") for seed in (1, 2))
    fp = doors.groupBy(PERSON, "sess").agg(F.sum(h1).alias("f1"), F.sum(h2).alias("f2"), F.count(F.lit(1)).alias("len"))
    counted = sess.where(F.col("n") >= 2).join(fp, [PERSON, "sess"], "left").fillna(0, ["f1", "f2", "len"])
    paths = counted.groupBy("f1", "f2", "len").agg(
        F.count(F.lit(1)).alias("sessions"), F.min(F.struct(PERSON, "sess")).alias("rep"))
    stats = paths.agg(F.count(F.lit(1)).alias("distinct_paths"), F.sum("sessions").alias("_total"))
    reps = paths.select("sessions", F.col("rep")[PERSON].alias(PERSON), F.col("rep")["sess"].alias("sess"))
    # Candidates: every path tied with the k-th count, so the text tie-break stays exact.
    kth = reps.orderBy(F.desc("sessions")).limit(k).agg(F.min("sessions").alias("_kth"))
    cand = with_scalars(reps, kth).where(F.col("sessions") >= F.col("_kth")).select(PERSON, "sess", "sessions")
    # Ties at the k-th count can be many, so the candidate set is joined without a broadcast hint.
    cand_doors = doors.join(cand, [PERSON, "sess"])
    arrays = cand_doors.groupBy(PERSON, "sess").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "door_id"))), lambda s: s["door_id"]).alias("path"))
    arrays = cand.join(arrays, [PERSON, "sess"], "left") \
        .withColumn("path", F.coalesce("path", F.array().cast("array<string>"))) \
        .withColumn("_text", F.array_join("path", ">"))
    order = [F.desc("sessions"), F.asc("_text")]
    top = arrays.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return with_scalars(top, stats).select(
        F.col("rank").cast("int"), "path", "sessions", "distinct_paths",
        (F.col("distinct_paths") / F.col("_total")).cast("double").alias("diversity"))


def multi_door_sessions(ev: DataFrame) -> DataFrame:
    """Count, mean doors and mean events of sessions touching more than one door."""
    s = sessionize(ev).where(F.col("doors") > 1)
    return s.agg(F.count(F.lit(1)).alias("sessions"), F.avg("doors").alias("mean_doors"),
                 F.avg("events").alias("mean_events"))


def _entropy(df: DataFrame, value: Column, name: str, eps: float = 0.0) -> DataFrame:
    """Per person: entropy in bits of the shares of `value` (null values left out), and distinct values."""
    c = df.where(value.isNotNull()).groupBy(PERSON, value.alias("_v")).agg(F.count(F.lit(1)).alias("c"))
    p = F.col("c") / F.sum("c").over(Window.partitionBy(PERSON))
    c = c.withColumn("p", p)
    return c.groupBy(PERSON).agg((-F.sum(F.col("p") * F.log2(F.col("p") + eps))).alias(name),
                                 F.count(F.lit(1)).alias(name + "_n"))


def pattern_consistency(ev: DataFrame) -> DataFrame:
    """Consistency of hours and doors from normalised entropies, with population mean and sd."""
    p = _persons(ev)
    n = p.groupBy(PERSON).agg(F.count(F.lit(1)).alias("events"))
    hh = _entropy(p, E.hour(), "hh", 1e-10)
    hd = _entropy(p, F.col("door_id"), "hd", 1e-10)
    t = n.join(hh, PERSON, "left").join(hd, PERSON, "left")
    hour_c = 1 - F.col("hh") / LOG2_24
    door_c = F.when(F.coalesce(F.col("hd_n"), F.lit(0)) <= 1, F.lit(1.0)).otherwise(1 - F.col("hd") / F.log2("hd_n"))
    t = t.withColumn("consistency", F.when(F.col("events") < 3, F.lit(0.0)).otherwise((hour_c + door_c) / 2))
    pop = t.agg(F.avg("consistency").alias("pop_mean"), F.stddev_pop("consistency").alias("pop_sd"))
    return with_scalars(t, pop).select(PERSON, "consistency", "pop_mean", "pop_sd")


def temporal_diversity(ev: DataFrame) -> DataFrame:
    """Hour-of-day and weekday diversity as normalised entropies, and their mean."""
    p = _persons(ev)
    hh = _entropy(p, E.hour(), "hh")
    hw = _entropy(p, E.weekday(), "hw")
    t = hh.join(hw, PERSON)
    hd, wd = F.col("hh") / LOG2_24, F.col("hw") / LOG2_7
    return t.select(PERSON, hd.alias("hour_diversity"), wd.alias("weekday_diversity"), ((hd + wd) / 2).alias("diversity"))


def unusual_hours_test(ev: DataFrame, alpha: float = 0.05, min_events: int = 5) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov test of each person's hours against all events.

    Both distributions are 24-bin histograms: each tested person becomes 24
    (person, hour) rows, whose running shares are compared with the broadcast
    cumulative shares of all events.
    """
    hours = ev.groupBy(E.hour().alias("h")).agg(F.count(F.lit(1)).alias("c"))
    cum_all = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # 24 rows
    fa = hours.select("h", F.sum("c").over(cum_all).alias("ca"), F.sum("c").over(Window.partitionBy(F.lit(1)))
                      .alias("m"))
    grid = ev.sparkSession.range(24).select(F.col("id").cast("int").alias("h"))
    fa = grid.join(fa, "h", "left")
    fa = fa.select("h", F.max("ca").over(cum_all).alias("ca"), F.max("m").over(Window.partitionBy(F.lit(1))).alias("m"))
    ph = _persons(ev).groupBy(PERSON, E.hour().alias("h")).agg(F.count(F.lit(1)).alias("c"))
    n = ph.groupBy(PERSON).agg(F.sum("c").alias("n")).where(F.col("n") >= min_events)
    cells = n.crossJoin(F.broadcast(grid)).join(ph, [PERSON, "h"], "left").fillna(0, ["c"])
    run = Window.partitionBy(PERSON).orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("cp", F.sum("c").over(run)).join(F.broadcast(fa), "h")
    d = cells.groupBy(PERSON, "n", "m").agg(
        F.max(F.abs(F.col("cp") / F.col("n") - F.col("ca") / F.col("m"))).alias("d_stat"))
    nn, m = F.col("n").cast("double"), F.col("m").cast("double")
    lam = F.col("d_stat") * F.sqrt(nn * m / (nn + m))
    d = d.withColumn("p_value", ks_pvalue(lam))
    return d.select(PERSON, F.col("n").cast("bigint").alias("events"), "d_stat", "p_value",
                    (F.col("p_value") < alpha).alias("unusual"))


def failure_outliers(ev: DataFrame) -> DataFrame:
    """People whose denial rate is above 3 × the population's and above 0.1."""
    b = _person_base(ev).select(PERSON, "events", (F.col("denied") / F.col("events")).alias("denied_rate"))
    b = with_scalars(b, _population_rates(ev).select(F.col("pop_denied").alias("population_rate")))
    return b.where((F.col("denied_rate") > 3 * F.col("population_rate")) & (F.col("denied_rate") > 0.1)) \
        .select(PERSON, "events", "denied_rate", "population_rate")


def behavior_summary(ev: DataFrame) -> DataFrame:
    """One-row behaviour digest over all people."""
    b = _person_base(ev)
    a = b.agg(F.count(F.lit(1)).alias("people"), F.sum("events").alias("_ev"), F.avg("hours").alias("mean_hours"),
              F.avg("doors").alias("mean_doors"), F.count_if(F.col("weekend") > 0).alias("_wk"),
              F.count_if(F.col("off_hours") > 0).alias("_off"), F.count_if(F.col("denied") >= 5).alias("heavy_deniers"))
    s = ev.agg(E.rate(E.is_granted()).alias("success_rate"))
    return a.crossJoin(s).select(
        "people", F.try_divide(F.col("_ev").cast("double"), F.col("people")).alias("events_per_person"),
        F.col("success_rate").cast("double"), F.col("mean_hours").cast("double"), F.col("mean_doors").cast("double"),
        F.try_divide(F.col("_wk").cast("double"), F.col("people")).alias("weekend_share"),
        F.try_divide(F.col("_off").cast("double"), F.col("people")).alias("off_hours_share"), "heavy_deniers")
