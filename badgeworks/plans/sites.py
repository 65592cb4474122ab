"""Reports on sites, visitors and the people register, and the incident job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgeworks.operators import incidents, sites
from badgeworks.plans.detection import prepared
from badgeworks.session import scratch_path
from badgeworks.tables import canonical, load

ODD_SINCE = "2024-02-01 00:00:00"
SWIPE = ("timestamp", "person_id", "door_id", "access_result")


def facility_report(spark: SparkSession, root: str) -> DataFrame:
    """Doors, traffic, people, success, denials and activity outside opening hours of every facility."""
    return sites.facility_report(canonical(spark, root, *SWIPE), load(spark, root, "doors"), load(spark, root, "facilities"))


def site_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """People and visitors on each site, hour by hour."""
    return sites.site_occupancy(canonical(spark, root, *SWIPE), load(spark, root, "people"), load(spark, root, "doors"))


def unaccompanied_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Entries of visitors who have no host, or whose host is not on site that day."""
    return sites.unaccompanied_visitors(canonical(spark, root, "event_id", *SWIPE), load(spark, root, "people"), load(spark, root, "doors"))


def door_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Who passes doors together with whom, and how often."""
    return sites.door_contacts(canonical(spark, root, "event_id", *SWIPE))


def access_review(spark: SparkSession, root: str) -> DataFrame:
    """Unregistered, never seen, dormant and active people, and the critical doors they enter."""
    return sites.access_review(canonical(spark, root, *SWIPE), load(spark, root, "people"), load(spark, root, "doors"))


def odd_door_visits(spark: SparkSession, root: str) -> DataFrame:
    """Entries through a door that neither the person nor a colleague has used before."""
    return sites.odd_door_visits(canonical(spark, root, "event_id", *SWIPE), load(spark, root, "people"), ODD_SINCE)


def incident_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Store the anomalies of all events and open one ticket per event, in a new store."""
    people, doors, facilities = (load(spark, root, name) for name in ("people", "doors", "facilities"))
    return incidents.open_tickets(prepared(spark, root), people, doors, facilities, scratch_path(spark, "incidents"), ODD_SINCE)
