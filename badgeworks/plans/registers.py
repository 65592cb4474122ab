"""Jobs over the raw event feed, the people and door registers and the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeworks.operators import clean, logs, queries, security, text
from badgeworks.session import rejects_path
from badgeworks.sources import saves
from badgeworks.tables import RAW_EVENT_COLUMNS, canonical, load


def canonical_events(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, de-duplicated event table."""
    return canonical(spark, root)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the raw event feed."""
    return clean.profile_columns(load(spark, root, "access_events").select(*RAW_EVENT_COLUMNS))


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality scores of the raw event feed under the three presets."""
    return clean.quality_score(load(spark, root, "access_events").select(*RAW_EVENT_COLUMNS))


def completeness_grade(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the required fields of the raw feed and a grade."""
    return clean.completeness_grade(load(spark, root, "access_events"))


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per-source and overall manifest of the raw feed."""
    return clean.source_manifest(load(spark, root, "access_events"))


def filter_events(spark: SparkSession, root: str) -> DataFrame:
    """Denied events of the first week of February, newest first, at most 10,000."""
    return queries.filter_events(canonical(spark, root), start="2024-02-01 00:00:00",
                                 end="2024-02-07 23:59:59.999999", result="Denied", limit=10000)


def find_people(spark: SparkSession, root: str) -> DataFrame:
    """Third page (rows 101–150) of the Engineering department."""
    return queries.find_people(load(spark, root, "people"), department="Engineering", offset=100, limit=50)


def validate_people(spark: SparkSession, root: str) -> DataFrame:
    """First broken rule of each people row; the invalid rows are also kept apart, whole."""
    people = load(spark, root, "people")
    saves.append(clean.invalid_people(people), rejects_path(spark, "people"), alone=True)
    return clean.validate_people(people)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Display-safe people names."""
    return text.clean_text(load(spark, root, "people"))


def pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    """People ids and names replaced by SHA-256 digests."""
    return clean.pseudonymize(load(spark, root, "people"))


def scan_unsafe_text(spark: SparkSession, root: str) -> DataFrame:
    """Unsafe-input scan of audit details, people names and door names."""
    cells = text.text_cells([
        ("security_audit", load(spark, root, "security_audit"), "event_id", ["details"]),
        ("people", load(spark, root, "people"), "person_id", ["name"]),
        ("doors", load(spark, root, "doors"), "door_id", ["door_name"]),
    ])
    return text.scan_unsafe_text(cells)


def policy_violations(spark: SparkSession, root: str) -> DataFrame:
    """Policy violations by type, high when one occurs at a critical door."""
    return security.policy_violations(canonical(spark, root), load(spark, root, "doors"))


def layer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, success, people and denials per security layer."""
    return security.layer_metrics(canonical(spark, root), load(spark, root, "doors")).drop("weight")


def layer_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted security-layer score and grade."""
    return security.layer_score(security.layer_metrics(canonical(spark, root), load(spark, root, "doors")))


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per metric type: count, mean, min, max and nearest-rank percentiles."""
    return logs.metric_summary(load(spark, root, "perf_metrics"))


def slow_operations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 slowest operations over one second."""
    return logs.slow_operations(load(spark, root, "perf_metrics"))


def query_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Database queries grouped into literal-free patterns."""
    return logs.query_patterns(load(spark, root, "perf_metrics"))


def time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per session and function time profile."""
    return logs.time_profile(load(spark, root, "perf_metrics"))


def hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cache hit rates."""
    return logs.hit_rates(load(spark, root, "perf_metrics"))


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Security audit log summary."""
    return logs.audit_summary(load(spark, root, "security_audit"))


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with their door register attributes."""
    from badgeworks.operators.doors import enrich_events as enrich
    return enrich(canonical(spark, root), load(spark, root, "doors"))


def severe_audit_events(spark: SparkSession, root: str) -> DataFrame:
    """High and critical events of the security audit log, for follow-up."""
    return logs.audit_alerts(load(spark, root, "security_audit"))


def find_doors(spark: SparkSession, root: str, facility_id: str = "FAC001") -> DataFrame:
    """The doors of one facility, and all critical doors, each under its own look-up."""
    return queries.look_up_doors(load(spark, root, "doors"), facility_id)


def clearance_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Granted entries by people whose clearance is below what the door requires."""
    return security.clearance_breaches(canonical(spark, root), load(spark, root, "people"), load(spark, root, "doors"))
