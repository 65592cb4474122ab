"""Table loading and the canonical schemas.

Every job takes the folder that holds the tables (`<root>/<name>.parquet`) and
reads only the columns its plan needs; Catalyst prunes the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_COLUMNS = [
    "event_id", "timestamp", "person_id", "door_id", "badge_id", "access_result",
    "is_standard", "badge_status", "door_held_open_time", "entry_without_badge",
    "device_status", "source_file", "ingested_at",
]

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("door_id", T.StringType()),
    T.StructField("badge_id", T.StringType()),
    T.StructField("access_result", T.StringType()),
    T.StructField("badge_status", T.StringType()),
    T.StructField("door_held_open_time", T.DoubleType()),
    T.StructField("entry_without_badge", T.BooleanType()),
    T.StructField("device_status", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]
EVENT_SCHEMA = T.StructType([T.StructField("is_standard", T.BooleanType()) if c == "is_standard" else RAW_EVENT_SCHEMA[c]
                             for c in EVENT_COLUMNS])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def canonical(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The cleaned, de-duplicated event table `ev` of the folder `root`; with `columns`, only these.

    Naming the columns that a report needs keeps the others out of the shuffle that removes repeated events.
    """
    from badgeworks.operators.clean import canonical_events
    return canonical_events(load(spark, root, "access_events"), list(columns) or EVENT_COLUMNS)
