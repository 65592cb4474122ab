"""Cleaning and data-quality operators.

`canonical_events` turns the raw feed into the event table every analytic
operator takes (`ev`): one row per event, results stripped of the vendor
`"Access "` prefix, rows without a parsable time removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.tables import EVENT_COLUMNS, RAW_EVENT_COLUMNS

_TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _field_digest(name: str, dtype: str) -> Column:
    c = F.col(name)
    if dtype == "timestamp":
        text = F.date_format(c, _TS_TEXT)
    elif dtype in ("double", "boolean"):
        text = c.cast("string")
    else:
        text = c
    return F.coalesce(F.md5(text), F.lit("n"))


_RAW_TYPES = {
    "timestamp": "timestamp", "ingested_at": "timestamp",
    "door_held_open_time": "double", "entry_without_badge": "boolean",
}


def row_fingerprint(columns: list[str]) -> Column:
    """MD5 over per-field digests, so nulls, empty strings and separators never collide."""
    parts = [_field_digest(c, _RAW_TYPES.get(c, "string")) for c in columns]
    return F.md5(F.concat_ws(",", *parts))


def plain_result() -> Column:
    """`access_result` without the vendor prefix."""
    return F.replace(F.col("access_result"), F.lit("Access "), F.lit(""))


def earliest_copies(rows: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per event_id: the earliest by timestamp, then ingested_at, then the other columns, nulls first.

    Only what decides on the asked `columns` is shuffled: the columns up to the last of them in that order.
    Spark keeps the first copy of each task before the shuffle, so a hot id never gathers in one task. Ids often begin
    alike, which makes them slow to sort, so a hash of the id comes first.
    """
    order = ["timestamp", "ingested_at", *[c for c in EVENT_COLUMNS if c not in ("event_id", "timestamp", "ingested_at", "is_standard")]]
    deciding = order[:max([order.index(c) for c in columns if c in order], default=0) + 1]
    copies = Window.partitionBy(F.xxhash64("event_id"), "event_id").orderBy(*deciding)
    return rows.select("event_id", *deciding, F.row_number().over(copies).alias("_place")).where("_place = 1").drop("_place")


def canonical_events(raw: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Clean and de-duplicate the raw event feed; returns the asked `columns` of every event.

    * rows with a null timestamp are dropped;
    * every exact `"Access "` is removed from `access_result`; `is_standard`
      tells whether the result is then one of the four enum values;
    * rows sharing an `event_id` are one event: the earliest `timestamp`, then
      the earliest `ingested_at` wins; rows tied on both are ordered by the
      remaining columns (nulls first), so the choice is deterministic. The
      reduction is a `min` over a struct, so it is combined map-side and a
      hot id never gathers in one task;
    * rows without an `event_id` are all kept and get the id
      `gen-<md5 of the row>-<n>`, n numbering exact repeats. Repeats are counted
      with a partial aggregation and expanded again, so skew-free as well.
      Where the id is not asked for, these rows pass as they are.
    """
    source = ["access_result" if c == "is_standard" else c for c in columns]
    base = raw.where(F.col("timestamp").isNotNull())
    best = earliest_copies(base.where(F.col("event_id").isNotNull()).withColumn("access_result", plain_result()), source)

    unkeyed = base.where(F.col("event_id").isNull())
    if "event_id" in columns:
        told_apart = [c for c in RAW_EVENT_COLUMNS if c != "event_id"]
        groups = unkeyed.groupBy(*told_apart).agg(F.count(F.lit(1)).alias("_n"))
        unkeyed = groups.withColumn("_occ", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))) \
            .withColumn("event_id", F.concat(F.lit("gen-"), row_fingerprint(told_apart), F.lit("-"), F.col("_occ").cast("string")))

    cols = list(dict.fromkeys(source))
    cleaned = best.select(*cols).unionByName(unkeyed.withColumn("access_result", plain_result()).select(*cols))
    if "is_standard" in columns:
        cleaned = cleaned.withColumn("is_standard", F.coalesce(F.col("access_result").isin(E.RESULTS), F.lit(False)))
    return cleaned.select(*columns)


def classify_outcome(ev: DataFrame) -> DataFrame:
    """Lenient success and failure flags under the three outcome presets."""
    r = F.lower(F.trim(F.col("access_result")))
    f = F.lit(False)
    return ev.select(
        "event_id",
        F.coalesce(r.isin("granted", "success", "true", "1"), f).alias("in_set"),
        F.coalesce(r.isin("granted", "success"), f).alias("named"),
        F.coalesce(r.contains("grant") | r.contains("success"), f).alias("contains_success"),
        F.coalesce(r.contains("den") | r.contains("fail"), f).alias("contains_failure"),
    )


def keep_valid_enums(ev: DataFrame) -> DataFrame:
    """Rows whose result and badge status are enum values; nulls fail."""
    return ev.where(F.col("access_result").isin(E.RESULTS) & F.col("badge_status").isin(E.BADGE_STATUSES))


def with_calendar(ev: DataFrame) -> DataFrame:
    """Calendar parts and the weekend, business-hours and night flags."""
    return ev.select(
        "event_id", "timestamp",
        E.event_date().alias("event_date"),
        E.hour().alias("hour"),
        F.minute("timestamp").alias("minute"),
        E.day_name().alias("day_name"),
        E.weekday().alias("weekday"),
        F.weekofyear("timestamp").alias("iso_week"),
        F.month("timestamp").alias("month"),
        E.quarter_start().alias("quarter_start"),
        (E.hour() + F.minute("timestamp") / 60.0).alias("hour_fraction"),
        E.is_weekend().alias("is_weekend"),
        E.is_business().alias("is_business"),
        E.is_night().alias("is_night"),
    )


def _as_text(name: str, dtype: str) -> Column:
    c = F.col(name)
    if dtype.startswith("timestamp"):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(c, _TS_TEXT)
        return F.when(F.unix_micros(c.cast("timestamp")) % 1000000 == 0, whole).otherwise(frac)
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def profile_columns(df: DataFrame, numeric: tuple[str, ...] = ("door_held_open_time",), top: int = 10) -> DataFrame:
    """Null counts, numeric statistics, distinct counts and top values per column.

    Text columns are unpivoted to (column, value) and counted once; the top
    values come from a ranked window that Spark limits per partition before
    its shuffle, so a column with billions of distinct values stays cheap.
    """
    types = dict(df.dtypes)
    spark = df.sparkSession
    columns = list(df.columns)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    null_rows = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in columns
    ])).alias("s")).select("s.*")

    num_cols = [c for c in columns if c in numeric]
    other = [c for c in columns if c not in numeric]
    if num_cols:
        num_stats = df.agg(*[F.struct(
            F.lit(c).alias("column_name"), F.avg(c).alias("mean"),
            F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max")) .alias(c) for c in num_cols])
        num_rows = num_stats.select(F.explode(F.array(*[F.col(c) for c in num_cols])).alias("s")).select("s.*")
    else:
        num_rows = spark.createDataFrame([], "column_name string, mean double, min double, max double")

    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c, types[c]).alias("value")) for c in other
    ])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.col("value").cast("binary"))
    ranked = counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= top)
    tops = ranked.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rk", "value", "count"))),
                    lambda s: F.struct(s["value"].alias("value"), s["count"].alias("count"))).alias("top_values"))
    other_df = spark.createDataFrame([(c,) for c in other], "column_name string")
    text_rows = other_df.join(distinct, "column_name", "left").join(tops, "column_name", "left") \
        .select("column_name", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                F.coalesce("top_values", F.array().cast("array<struct<value:string,count:bigint>>")).alias("top_values"))

    out = null_rows.join(num_rows, "column_name", "left").join(text_rows, "column_name", "left")
    return out.select(
        "column_name",
        F.when(F.col("column_name").isin(num_cols), F.lit("numeric")).otherwise(F.lit("other")).alias("kind"),
        "nulls", "mean", "min", "max", "distinct", "top_values")


def quality_score(df: DataFrame) -> DataFrame:
    """Scores from missing cells M and repeated rows D over R rows and C columns, three presets.

    Repeated rows are found by a digest of all cells, so whole rows are neither moved nor kept in memory.
    """
    columns = list(df.columns)
    ncols = len(columns)
    miss = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in columns])
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(miss), F.lit(0)).alias("missing_cells"))
    # Adding zero turns -0.0, which equals 0.0, into it.
    cells = [F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c) for c, kind in df.dtypes]
    texts = [c.cast("string") for c in cells]
    row = F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("n")) for t in texts])  # lengths keep the cells apart
    digest = F.unhex(F.md5(row))
    distinct = df.select(digest.alias("row")).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    t = totals.crossJoin(distinct)
    r = F.col("rows").cast("double")
    m = F.col("missing_cells").cast("double")
    d = (F.col("rows") - F.col("distinct_rows")).cast("double")
    nonempty = F.col("rows") > 0

    def score(expr: Column) -> Column:
        return F.when(nonempty, F.greatest(F.lit(0.0), expr))

    return t.select(
        F.col("rows").cast("bigint").alias("rows"), F.lit(ncols).cast("int").alias("columns"),
        F.col("missing_cells").cast("bigint").alias("missing_cells"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        score(100 - F.try_divide(100 * m, r * ncols) - F.try_divide(10 * d, r)).alias("cells_score"),
        score(100 - F.try_divide(100 * (m + d), r)).alias("rows_score"),
        score(100 - F.try_divide(100 * m, r) - F.try_divide(10 * d, r)).alias("mixed_score"),
    )


def completeness_grade(raw: DataFrame) -> DataFrame:
    """Null counts of the four required fields and a grade from their mean rate."""
    req = ["person_id", "door_id", "access_result", "timestamp"]
    t = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in req])
    rate = F.try_divide(sum(F.col(f"{c}_nulls") for c in req) / 4.0, F.col("_rows").cast("double"))
    t = t.withColumn("null_rate", rate)
    grade = F.when(F.col("null_rate").isNull(), "poor").when(F.col("null_rate") < 0.01, "excellent") \
        .when(F.col("null_rate") < 0.05, "good").when(F.col("null_rate") < 0.10, "fair").otherwise("poor")
    return t.select(*[F.col(f"{c}_nulls").cast("bigint") for c in req], "null_rate", grade.alias("grade"))


def broken_rule() -> Column:
    """First rule that a row of the people register breaks, or null."""
    blank = F.col("person_id").isNull() | (F.trim(F.col("person_id")) == "")
    clearance = F.col("clearance_level").isNotNull() & ~F.col("clearance_level").between(1, 10)
    risk = F.col("risk_score").isNotNull() & ~F.col("risk_score").between(0.0, 1.0)
    no_host = F.col("is_visitor").eqNullSafe(True) & (
        F.col("host_person_id").isNull() | (F.trim(F.col("host_person_id")) == ""))
    return F.when(blank, "blank_id").when(clearance, "clearance_range").when(risk, "risk_range") \
        .when(no_host, "visitor_without_host")


def validate_people(people: DataFrame) -> DataFrame:
    """First broken rule of each people row, or null."""
    return people.select("person_id", "name", broken_rule().alias("violation"))


def invalid_people(people: DataFrame) -> DataFrame:
    """The whole rows that break a rule, with the rule."""
    return people.withColumn("violation", broken_rule()).where(F.col("violation").isNotNull())


def pseudonymize(people: DataFrame) -> DataFrame:
    """SHA-256 hex digests of the person id and name; the department is kept."""
    return people.select(F.sha2(F.col("person_id"), 256).alias("person_hash"),
                         F.sha2(F.col("name"), 256).alias("name_hash"), "department")


def source_manifest(raw: DataFrame) -> DataFrame:
    """Rows, people, doors and time range per source file, plus a total row (source_file null)."""
    per = raw.groupBy("source_file").agg(
        F.lit(1).cast("bigint").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("person_id").alias("people"), F.count_distinct("door_id").alias("doors"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    total = raw.agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("person_id").alias("people"), F.count_distinct("door_id").alias("doors"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias("source_file"), "*"))


# Text timestamp formats of vendor exports, tried in order.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyyMMdd HHmmss",
                     "MM/dd/yyyy hh:mm:ss a", "dd/MM/yyyy HH:mm"]


def parse_timestamp(text: Column) -> Column:
    """Wall-clock timestamp from the first format that parses; null when none does."""
    t = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in TIMESTAMP_FORMATS])


def normalize_result(result: Column) -> Column:
    """Vendor result words onto the enum: 'Access ' removed, success/true/1 → Granted, fail/false/0 → Denied."""
    r = F.replace(result, F.lit("Access "), F.lit(""))
    low = F.lower(F.trim(r))
    return F.when(low.isin("granted", "success", "true", "1"), "Granted") \
        .when(low.isin("denied", "fail", "failed", "false", "0"), "Denied") \
        .when(low == "timeout", "Timeout").when(low == "error", "Error").otherwise(r)


def normalize_combined(combined: DataFrame) -> DataFrame:
    """Combined upload rows → raw event rows: parsed time, normalised result, an id per source row.

    The id is a digest of the upload and row number, so re-running the job
    gives the same ids and a re-upload under another name stays a separate source.
    """
    eid = F.concat(F.lit("up-"), F.substring(F.sha2(F.concat_ws(":", F.col("upload_id").cast("string"),
                                                                 F.col("row_number").cast("string")), 256), 1, 24))
    blank = F.when(F.trim(F.col("person_id")) == "", None).otherwise(F.col("person_id"))
    return combined.select(
        eid.alias("event_id"), parse_timestamp(F.col("timestamp_text")).alias("timestamp"), blank.alias("person_id"),
        "door_id", F.lit(None).cast("string").alias("badge_id"), normalize_result(F.col("access_result"))
        .alias("access_result"), F.lit(None).cast("string").alias("badge_status"),
        F.lit(None).cast("double").alias("door_held_open_time"), F.lit(None).cast("boolean").alias("entry_without_badge"),
        F.lit(None).cast("string").alias("device_status"), F.lit(None).cast("string").alias("raw_data"),
        "source_file", F.col("processed_at").alias("ingested_at"))
