"""Incidents: the anomalies of single events, stored, and one ticket for each event that has any."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeworks.functions.ordering import with_close_previous
from badgeworks.operators import anomalies, security, sites
from badgeworks.sources import saves

# Kinds of anomaly, in the order in which a ticket lists them.
KINDS = ["probable-tailgate-anomaly", "multiple-attempts-anomaly", "access-outside-clearance-anomaly",
         "unaccompanied-visitor-anomaly", "odd-door-anomaly", "forced-entry-or-door-held-open"]
ANOMALIES_SCHEMA = "event_id string, anomaly string"
TICKETS_SCHEMA = "ticket_id string, event_id string, anomalies array<string>, facility_name string, area_id string, device_id string"


def event_anomalies(ev: DataFrame, people: DataFrame, doors: DataFrame, since: str) -> DataFrame:
    """One row per event and kind of anomaly. Doors count as odd from `since` on."""
    again = with_close_previous(ev.select("person_id", "timestamp", "event_id"), "person_id", [], 30.0)
    forced = F.col("entry_without_badge") | ((F.col("door_held_open_time") > 30) & (F.col("door_held_open_time") < 9999))
    found = [anomalies.tailgating(ev), again, security.clearance_breaches(ev, people, doors), sites.unaccompanied_visitors(ev, people, doors),
             sites.odd_door_visits(ev, people, since), ev.where(forced)]
    return reduce(DataFrame.union, [rows.select("event_id", F.lit(kind).alias("anomaly")) for kind, rows in zip(KINDS, found)])


def open_tickets(ev: DataFrame, people: DataFrame, doors: DataFrame, facilities: DataFrame, store: str, since: str) -> DataFrame:
    """Find and store the anomalies of the events, and open a ticket for every event that has none yet.

    `store` holds two append-only tables, `anomalies` and `tickets`. What an earlier run stored is neither
    stored again nor changed, also where that run stopped between the two. Returns all stored tickets.
    """
    spark = ev.sparkSession
    kept, opened = os.path.join(store, "anomalies"), os.path.join(store, "tickets")
    known = saves.read(spark, kept, ANOMALIES_SCHEMA)
    saves.append(event_anomalies(ev, people, doors, since).join(known, ["event_id", "anomaly"], "left_anti"), kept)

    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("anomaly"))
    listed = saves.read(spark, kept, ANOMALIES_SCHEMA).groupBy("event_id") \
        .agg(F.transform(F.array_sort(F.collect_set(F.struct(place, "anomaly"))), lambda a: a["anomaly"]).alias("anomalies"))
    new = listed.join(saves.read(spark, opened, TICKETS_SCHEMA), "event_id", "left_anti").join(ev.select("event_id", "door_id"), "event_id")
    sited = new.join(doors.select("door_id", "facility_id", "area_id", "device_id"), "door_id", "left") \
        .join(facilities.select("facility_id", "facility_name"), "facility_id", "left")
    ticket = F.concat(F.lit("T-"), F.sha2("event_id", 256))
    saves.append(sited.select(ticket.alias("ticket_id"), "event_id", "anomalies", "facility_name", "area_id", "device_id"), opened)
    return saves.read(spark, opened, TICKETS_SCHEMA)
