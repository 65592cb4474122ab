"""Door intelligence jobs over the doors seen in the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgeworks.operators import doors
from badgeworks.session import scratch_path
from badgeworks.tables import canonical, load


def infer_floor(spark: SparkSession, root: str) -> DataFrame:
    """Floor number of every door from its device name."""
    return doors.infer_floor(canonical(spark, root))


def infer_security_level(spark: SparkSession, root: str) -> DataFrame:
    """Security level of every door from keywords in its device name."""
    return doors.infer_security_level(canonical(spark, root))


def infer_roles(spark: SparkSession, root: str) -> DataFrame:
    """Entry, exit, elevator, stairwell and fire-escape flags of every door."""
    return doors.infer_roles(canonical(spark, root))


def door_display_name(spark: SparkSession, root: str) -> DataFrame:
    """Readable display name of every door."""
    return doors.door_display_name(canonical(spark, root))


def door_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog of all doors with inferred attributes and a confidence; also written for enrichment."""
    catalog = doors.door_catalog(canonical(spark, root))
    path = scratch_path(spark, "door-attributes")
    catalog.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def door_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the attributes of its door from the stored catalog; nulls without a door."""
    ev = canonical(spark, root).select("event_id", "source_file", "door_id")
    return ev.join(door_catalog(spark, root), "door_id", "left").select("event_id", "source_file", "door_id", *[
        "floor", "security_level", *doors.ROLE_COLUMNS, "is_other", "display_name", "confidence"])


def classify_doors_by_usage(spark: SparkSession, root: str) -> DataFrame:
    """Keyword roles, a 0–100 level and a volume-aware confidence per door."""
    return doors.classify_doors_by_usage(canonical(spark, root))


def resolve_door_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Final door attributes: manual edits over confirmed values over inferred ones."""
    return doors.resolve_door_attributes(doors.door_catalog(canonical(spark, root)),
                                         load(spark, root, "mapping_history"))


def estimate_floors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of floors per facility from four weighted detectors."""
    return doors.estimate_floors(load(spark, root, "doors"), canonical(spark, root))
