"""Retention: stored tables whose old rows move to an archive.

A retained table is an append-only table (see `saves`) with one more column, `archived`. Archiving rewrites the saves that
hold rows due for it and puts the result in their place with a single commit. A run that stops before the
commit has changed nothing, and one that is repeated finds nothing left to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from badgeworks.sources import saves


def with_mark(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("archived", T.BooleanType())])


def add(rows: DataFrame, table: str) -> None:
    """Add rows to a retained table; they are live until `archive` finds them too old."""
    saves.append(rows.withColumn("archived", F.lit(False)), table)


def read(spark: SparkSession, table: str, schema: T.StructType, archived: bool = False) -> DataFrame:
    """The live rows of a retained table, or those in its archive."""
    return saves.read(spark, table, with_mark(schema)).where(F.col("archived") == archived).drop("archived")


def archive(spark: SparkSession, table: str, schema: T.StructType, before: str) -> None:
    """Move the live rows with a `timestamp` earlier than `before` to the archive, repeated rows included."""
    due = ~F.col("archived") & F.coalesce(F.col("timestamp") < F.lit(before).cast("timestamp_ntz"), F.lit(False))
    rows = saves.read(spark, table, with_mark(schema))
    save = F.regexp_extract("_metadata.file_path", r".*/rows/([^/]+)/", 1)
    touched = [r[0] for r in rows.where(due).select(save).distinct().collect()] if saves.live_saves(spark, table) else []
    if touched:
        moved = saves.read_some(spark, table, with_mark(schema), touched).withColumn("archived", F.col("archived") | due)
        # Sorted, so that readers of live rows skip the row groups of the archive.
        saves.append(moved.sortWithinPartitions("archived", "timestamp"), table, replaces=tuple(touched))


def rows_by_date(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Number of rows of every date and where they are: event_date, location (`live` or `archive`), rows."""
    place = F.when(F.col("archived"), "archive").otherwise("live")
    return saves.read(spark, table, with_mark(schema)).groupBy(F.to_date("timestamp").alias("event_date"), place.alias("location")) \
        .agg(F.count("*").alias("rows"))
