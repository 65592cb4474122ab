"""What uploaded files brought: a load report per file, and door traffic over all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeworks.operators.clean import parse_timestamp
from badgeworks.operators.mapping import REQUIRED_FIELDS, match_required_headers


def filled(text: Column) -> Column:
    """The text, or null where it is empty."""
    return F.nullif(text, F.lit(""))


def upload_report(screened: DataFrame, combined: DataFrame, quarantined: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per upload: whether it was rejected, unmatched or loaded, and what was loaded or left out.

    A rejected file failed a screening check, an unmatched one lacks a header for a required field. `rows` counts
    loaded records, `quarantined` those with a wrong number of fields, `unreadable` loaded ones without a valid time.
    """
    matched = match_required_headers(headers).groupBy("upload_id").agg(F.count("header").alias("matched")).where(F.col("matched") == len(REQUIRED_FIELDS))
    times = combined.withColumn("time", parse_timestamp(F.col("timestamp_text")))
    loaded = times.groupBy("upload_id").agg(
        F.count("*").alias("rows"), F.count_distinct(filled(F.col("person_id"))).alias("people"), F.count_distinct(filled(F.col("door_id"))).alias("doors"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count_if(F.col("time").isNull()).alias("unreadable"))
    left_out = quarantined.groupBy("upload_id").agg(F.count("*").alias("quarantined"))
    status = F.when(~F.col("passed"), "rejected").when(F.col("matched").isNull(), "unmatched").otherwise("loaded")
    found = screened.join(matched, "upload_id", "left").join(left_out, "upload_id", "left").join(loaded, "upload_id", "left")
    return found.fillna(0, ["rows", "quarantined", "people", "doors", "unreadable"]).select(
        "upload_id", "filename", status.alias("status"), "issues", "rows", "quarantined", "people", "doors", "first_time", "last_time", "unreadable")


def uploaded_traffic(combined: DataFrame) -> DataFrame:
    """Swipes, people and success per door, and over all doors with door_id null.

    A swipe is one combination of time, person, door and outcome: a file that is uploaded again adds repeats only.
    Records without a valid time are left out.
    """
    result = F.lower(F.trim(F.replace(F.col("access_result"), F.lit("Access "), F.lit(""))))
    granted = F.coalesce(result.isin("granted", "success", "true", "1"), F.lit(False))
    rows = combined.select("upload_id", parse_timestamp(F.col("timestamp_text")).alias("time"), filled(F.col("person_id")).alias("person"),
                           filled(F.col("door_id")).alias("door"), granted.alias("granted")).where("time IS NOT NULL")
    swipes = rows.groupBy("time", "person", "door", "granted").agg(F.count("*").alias("copies"))

    def totals(df: DataFrame, uploads: DataFrame, *by: str) -> DataFrame:
        found = df.groupBy(*by).agg(F.count("*").alias("events"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats"),
                                    F.count_distinct("person").alias("people"), F.avg(F.col("granted").cast("int")).alias("success_rate"),
                                    F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        counts = uploads.groupBy(*by).agg(F.count_distinct("upload_id").alias("uploads"))
        return found.join(counts, list(by)) if by else found.crossJoin(counts)  # one row each

    order = ["events", "repeats", "people", "success_rate", "uploads", "first_time", "last_time"]
    each = totals(swipes.where("door IS NOT NULL"), rows.where("door IS NOT NULL"), "door").select(F.col("door").alias("door_id"), *order)
    return each.union(totals(swipes, rows).select(F.lit(None).cast("string").alias("door_id"), *order))
