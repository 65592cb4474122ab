"""Trend operators over the daily and hour-of-day series of `ev`.

The series are calendar-sized (one row per date or hour), so ordering them
with an unpartitioned window is cheap; the rows behind them are reduced by a
`groupBy` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.functions.stats import quantiles, with_scalars
from badgeworks.operators.queries import counts_by, span_days


def _by_date():
    return Window.orderBy("event_date")  # over a calendar-sized daily series


def daily_series(ev: DataFrame) -> DataFrame:
    """One point per date with events: events, granted, people, success and position 0…n−1."""
    d = ev.groupBy(E.event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), E.count_where(E.is_granted()).alias("granted"),
        F.count_distinct("person_id").alias("people"))
    return d.withColumn("success", F.col("granted") / F.col("events")) \
        .withColumn("pos", (F.row_number().over(_by_date()) - 1).cast("double"))


def _fit(series: DataFrame, y: str, x: str = "pos") -> DataFrame:
    """Least squares of y on x: points, slope, intercept, r2 (flat series: slope 0, r2 1)."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    a = series.agg(F.count(F.lit(1)).alias("points"), F.regr_slope(yc, xc).alias("_s"),
                   F.regr_intercept(yc, xc).alias("_i"), F.regr_r2(yc, xc).alias("_r"),
                   F.var_pop(yc).alias("_vy"), F.avg(yc).alias("_my"))
    enough = F.col("points") >= 2
    flat = F.col("_vy") == 0
    return a.select(
        "points",
        F.when(enough, F.when(flat, F.lit(0.0)).otherwise(F.col("_s"))).alias("slope"),
        F.when(enough, F.when(flat, F.col("_my")).otherwise(F.col("_i"))).alias("intercept"),
        F.when(enough, F.when(flat, F.lit(1.0)).otherwise(F.col("_r"))).alias("r2"))


def _trend_row(fit: DataFrame, name: str) -> DataFrame:
    return fit.select(
        F.lit(name).alias("series"), F.col("points").cast("bigint").alias("points"), "slope", "intercept", "r2",
        (F.abs("slope") < 0.1).alias("stable"),
        F.when(F.col("slope").isNotNull(), F.least(F.abs("slope") * F.col("r2"), F.lit(1.0))).alias("strength"))


def linear_trend(ev: DataFrame) -> DataFrame:
    """Least-squares trend of daily events, people and success, and of hour-of-day counts."""
    daily = daily_series(ev)
    hourly = ev.groupBy(E.hour().alias("h")).agg(F.count(F.lit(1)).alias("events")) \
        .withColumn("pos", (F.row_number().over(Window.orderBy("h")) - 1).cast("double"))
    return _trend_row(_fit(daily, "events"), "daily_events") \
        .unionByName(_trend_row(_fit(daily, "people"), "daily_people")) \
        .unionByName(_trend_row(_fit(daily, "success"), "daily_success")) \
        .unionByName(_trend_row(_fit(hourly, "events"), "hourly_events"))


def rolling_volume(ev: DataFrame) -> DataFrame:
    """Daily volume with 7- and 30-point moving means (null until full) and their changes."""
    d = daily_series(ev)

    def full_mean(n: int) -> Column:
        frame = _by_date().rowsBetween(-(n - 1), 0)
        return F.when(F.count(F.lit(1)).over(frame) == n, F.avg("events").over(frame))

    d = d.withColumn("ma7", full_mean(7)).withColumn("ma30", full_mean(30))
    d = d.withColumn("pct_change", F.try_divide(F.col("events"), F.lag("events").over(_by_date())) - 1)
    d = d.withColumn("ma7_change", F.try_divide(F.col("ma7"), F.lag("ma7", 7).over(_by_date())) - 1)
    return d.select("event_date", "events", "ma7", "ma30", F.col("pct_change").cast("double"),
                    F.col("ma7_change").cast("double"))


def volume_stats(ev: DataFrame) -> DataFrame:
    """Statistics of daily volume and of its day-to-day change."""
    r = rolling_volume(ev)
    g = F.col("pct_change")
    return r.agg(
        F.avg("events").alias("mean"), F.min("events").alias("min"), F.max("events").alias("max"),
        F.stddev_samp("events").alias("sd"),
        F.try_divide(F.stddev_samp("events"), F.avg("events")).alias("cv"),
        F.avg(g).alias("growth_mean"), F.stddev_samp(g).alias("growth_sd"),
        F.max(g).alias("growth_max"), F.min(g).alias("growth_min"),
        F.count_if(g > 0).alias("up_days"), F.count_if(g < 0).alias("down_days"))


def growth_metrics(ev: DataFrame) -> DataFrame:
    """Week and month growth, annualised weekly ratio and mean second difference."""
    d = daily_series(ev).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    d = d.withColumn("d2", F.col("events") - 2 * F.lag("events", 1).over(_by_date()) + F.lag("events", 2).over(_by_date()))
    pos, n = F.col("pos"), F.col("n")

    def head_sum(k):
        return F.sum(F.when(pos < k, F.col("events")))

    def tail_sum(k):
        return F.sum(F.when(pos >= n - k, F.col("events")))

    a = d.agg(F.count(F.lit(1)).alias("points"), head_sum(7).alias("f7"), tail_sum(7).alias("l7"),
              head_sum(30).alias("f30"), tail_sum(30).alias("l30"), F.avg("d2").alias("acc"))
    p = F.col("points")
    ratio7 = F.try_divide(F.col("l7").cast("double"), F.col("f7"))
    return a.select(
        p.cast("bigint").alias("points"),
        F.when(p >= 14, ratio7 - 1).otherwise(0.0).alias("week_growth"),
        F.when(p >= 60, F.try_divide(F.col("l30").cast("double"), F.col("f30")) - 1).otherwise(0.0)
        .alias("month_growth"),
        F.when(p >= 30, F.pow(ratio7, F.lit(365.25) / p) - 1).otherwise(0.0).alias("annualized"),
        F.when(p >= 3, F.col("acc")).otherwise(0.0).cast("double").alias("acceleration"))


def forecast_volume(ev: DataFrame, horizon: int = 7) -> DataFrame:
    """Extend the daily line `horizon` days ahead with a confidence and a direction."""
    spark = ev.sparkSession
    d = daily_series(ev)
    fit = _fit(d, "events").crossJoin(d.agg(F.max("event_date").alias("last_date"),
                                            F.avg("events").alias("hist_mean")))
    hs = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    f = hs.crossJoin(F.broadcast(fit.where(F.col("points") >= 7)))
    f = f.withColumn("predicted", F.col("intercept") + F.col("slope") * (F.col("points") - 1 + F.col("horizon")))
    mean_pred = F.avg("predicted").over(Window.partitionBy(F.lit(1)))  # `horizon` rows
    conf = F.when(F.col("r2") > 0.7, "high").when(F.col("r2") > 0.4, "medium").otherwise("low")
    direction = F.when(mean_pred > 1.1 * F.col("hist_mean"), "rising") \
        .when(mean_pred < 0.9 * F.col("hist_mean"), "falling").otherwise("stable")
    return f.select("horizon", F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
                    F.col("predicted").cast("double"), conf.alias("confidence"), direction.alias("direction"))


def peak_periods(ev: DataFrame) -> DataFrame:
    """Top hours (3), weekdays (2) and quarter-hours of day (5), with peak intensity."""
    hours = ev.groupBy(E.hour().alias("h")).agg(F.count(F.lit(1)).alias("events"))
    intensity = hours.agg((F.max("events") / F.avg("events")).alias("intensity"))
    quarter = F.date_format(E.quarter_start(), "HH:mm")
    parts = []
    for grain, expr, k in (("hour", E.hour().cast("string"), 3), ("weekday", E.day_name(), 2),
                           ("quarter", quarter, 5)):
        g = ev.groupBy(expr.alias("value")).agg(F.count(F.lit(1)).alias("events"))
        top = g.orderBy(F.desc("events"), F.asc("value")).limit(k)
        parts.append(top.select(F.lit(grain).alias("grain"),
                                F.row_number().over(Window.orderBy(F.desc("events"), F.asc("value"))).alias("rank"),
                                "value", "events"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return with_scalars(out, intensity)


def peak_consistency(ev: DataFrame) -> DataFrame:
    """Steadiness of hourly volume across dates and share of dates peaking at the usual hour.

    The zero-filled date × hour grid is never built: per hour, the mean and
    variance over all D dates follow from the sums over dates with events.
    """
    cells = ev.groupBy(E.event_date().alias("d"), E.hour().alias("h")).agg(F.count(F.lit(1)).alias("c"))
    ndates = cells.agg(F.count_distinct("d").alias("D"))
    per_hour = cells.groupBy("h").agg(F.sum("c").alias("s"), F.sum(F.col("c") * F.col("c")).alias("ss"))
    per_hour = with_scalars(per_hour, ndates)
    mean = F.col("s") / F.col("D")
    var = F.try_divide(F.col("ss") - F.col("D") * mean * mean, F.col("D") - 1)
    cv = F.coalesce(F.try_divide(F.sqrt(F.greatest(var, F.lit(0.0))), mean), F.lit(0.0))
    consistency = per_hour.agg(F.greatest(F.lit(0.0), 1 - F.avg(cv) / 2).alias("consistency"))
    peaks = cells.groupBy("d").agg(F.min_by("h", F.struct(-F.col("c"), F.col("h"))).alias("peak"))
    peak_counts = peaks.groupBy("peak").agg(F.count(F.lit(1)).alias("k"))
    modal = peak_counts.agg(F.min_by("peak", F.struct(-F.col("k"), F.col("peak"))).alias("modal_peak"),
                            F.max("k").alias("_k"), F.sum("k").alias("_n"))
    return consistency.crossJoin(modal).select(
        "consistency", F.col("modal_peak").cast("int"), (F.col("_k") / F.col("_n")).cast("double").alias("peak_share"))


def off_peak_hours(ev: DataFrame) -> DataFrame:
    """Hours of day at or below the lower quartile of hourly volume, with their activity."""
    hours = ev.groupBy(E.hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), E.rate(E.is_granted()).alias("success_rate"),
        F.count_distinct("person_id").alias("people"))
    q = quantiles(hours, "events", {"q25": 0.25})
    return with_scalars(hours, q).where(F.col("events") <= F.col("q25")) \
        .select("hour", "events", "success_rate", "people")


def _cv(col: str) -> Column:
    return F.coalesce(F.try_divide(F.stddev_samp(col), F.avg(col)), F.lit(0.0))


def seasonality(ev: DataFrame) -> DataFrame:
    """Weekday and weekend mean daily volume; strength from day-name and hour variation."""
    d = daily_series(ev)
    wk = F.weekday("event_date") >= 5
    means = d.agg(F.avg(F.when(~wk, F.col("events"))).alias("weekday_mean"),
                  F.avg(F.when(wk, F.col("events"))).alias("weekend_mean"))
    by_day = ev.groupBy(E.day_name()).agg(F.count(F.lit(1)).alias("c")).agg(_cv("c").alias("cv_day"))
    by_hour = ev.groupBy(E.hour()).agg(F.count(F.lit(1)).alias("c")).agg(_cv("c").alias("cv_hour"))
    return means.crossJoin(by_day).crossJoin(by_hour).select(
        F.col("weekday_mean").cast("double"), F.col("weekend_mean").cast("double"),
        ((F.col("cv_day") + F.col("cv_hour")) / 2).alias("strength"))


def temporal_spread(ev: DataFrame) -> DataFrame:
    """Elapsed hours, distinct hours of day, hour spread and concentration."""
    h = E.hour()
    a = ev.agg(F.min("timestamp").alias("f"), F.max("timestamp").alias("l"),
               F.count_distinct(h).alias("dh"), F.stddev_samp(h).alias("hour_sd"),
               (F.max(h) - F.min(h)).alias("hour_range"))
    return a.select(((E.micros("l") - E.micros("f")) / 3.6e9).alias("elapsed_hours"),
                    F.col("dh").cast("int").alias("distinct_hours"), "hour_sd",
                    F.col("hour_range").cast("int"), (1 - F.col("dh") / 24.0).alias("concentration"))


def _gini_row(counts: DataFrame, kind: str) -> DataFrame:
    """Gini and top-decile share from the histogram of per-entity counts (no global sort of entities)."""
    hist = counts.groupBy(F.col("events").alias("v")).agg(F.count(F.lit(1)).alias("m"))
    asc = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    desc = Window.orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("prev", F.coalesce(F.sum("m").over(asc), F.lit(0))) \
        .withColumn("prev_desc", F.coalesce(F.sum("m").over(desc), F.lit(0)))
    v, m, prev = F.col("v").cast("double"), F.col("m").cast("double"), F.col("prev").cast("double")
    a = hist.agg(F.sum("m").alias("n"), F.sum(v * m).alias("sx"),
                 F.sum(v * (m * prev + m * (m + 1) / 2)).alias("six"))
    hist = with_scalars(hist, a.select("n"))
    k = F.greatest(F.lit(1), F.floor(F.col("n") / 10))
    taken = F.least(F.col("m"), F.greatest(F.lit(0), k - F.col("prev_desc")))
    top = hist.agg(F.sum(F.col("v") * taken).alias("top"))
    return a.crossJoin(top).select(
        F.lit(kind).alias("kind"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("entities"),
        (2 * F.col("six") / (F.col("n") * F.col("sx")) - (F.col("n") + 1) / F.col("n")).alias("gini"),
        (F.col("top") / F.col("sx")).cast("double").alias("top_share"))


def concentration(ev: DataFrame) -> DataFrame:
    """Gini index of events over people and over doors, and the busiest tenth's share."""
    return _gini_row(counts_by(ev, "person_id"), "person").unionByName(_gini_row(counts_by(ev, "door_id"), "door"))


def usage_and_loyalty(ev: DataFrame) -> DataFrame:
    """Heavy, light, one-time, regular and power users, busy doors, mean span and repeat share."""
    p = ev.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    d = counts_by(ev, "door_id")
    qp = quantiles(p, "events", {"q90": 0.9, "q25": 0.25})
    qd = quantiles(d, "events", {"q80": 0.8})
    pa = with_scalars(p, qp).agg(
        F.count_if(F.col("events") > F.col("q90")).alias("people_above_q90"),
        F.count_if(F.col("events") < F.col("q25")).alias("people_below_q25"),
        F.count_if(F.col("events") == 1).alias("one_time"), F.count_if(F.col("events") >= 10).alias("regular"),
        F.count_if(F.col("events") >= 50).alias("power"), F.avg(span_days()).alias("mean_span_days"),
        F.try_divide(F.count_if(F.col("events") > 1), F.count(F.lit(1))).cast("double").alias("repeat_share"))
    da = with_scalars(d, qd).agg(F.count_if(F.col("events") > F.col("q80")).alias("doors_above_q80"))
    return pa.crossJoin(da).select("people_above_q90", "people_below_q25", "doors_above_q80", "one_time", "regular",
                                   "power", "mean_span_days", "repeat_share")


def trend_summary(ev: DataFrame) -> DataFrame:
    """Daily and per-person volume, success overall and on the last date, mean trend strength."""
    t = ev.agg(F.count(F.lit(1)).alias("rows"), E.count_where(E.is_granted()).alias("granted"),
               F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    people = counts_by(ev, "person_id").agg(F.count(F.lit(1)).alias("people"))
    d = daily_series(ev)
    last = d.agg(F.max_by("success", "event_date").alias("last_day_success"),
                 F.stddev_samp("success").alias("daily_success_sd"))
    strength = linear_trend(ev).where(F.col("series") != "hourly_events") \
        .agg(F.avg("strength").alias("mean_strength"))
    return t.crossJoin(people).crossJoin(last).crossJoin(strength).select(
        (F.col("rows") / F.greatest(span_days(), F.lit(1))).cast("double").alias("events_per_day"),
        F.try_divide(F.col("rows").cast("double"), F.col("people")).alias("events_per_person"),
        F.try_divide(F.col("granted"), F.col("rows")).cast("double").alias("success_rate"),
        F.col("last_day_success").cast("double"), "daily_success_sd", "mean_strength")


def bucket_trend(ev: DataFrame, as_of: str = "2024-04-01 00:00:00", hours: int = 24) -> DataFrame:
    """Count and success per epoch-aligned bucket over [as_of − hours, as_of), with the count trend's sign."""
    size_us = max(1, hours // 12) * 3_600_000_000
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    w = ev.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    bucket = F.timestamp_micros(F.floor(E.micros("timestamp") / size_us) * size_us).cast("timestamp_ntz")
    b = w.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("events"), E.rate(E.is_granted()).alias("success_rate"))
    b = b.withColumn("pos", (F.row_number().over(Window.orderBy("bucket_start")) - 1).cast("double"))
    slope = _fit(b, "events").select(F.col("slope").alias("_slope"))
    direction = F.when(F.col("_slope") > 0, "increasing").when(F.col("_slope") < 0, "decreasing").otherwise("stable")
    return with_scalars(b, slope).select("bucket_start", "events", F.col("success_rate").cast("double"),
                                         direction.alias("direction"))
