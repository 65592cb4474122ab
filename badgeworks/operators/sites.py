"""Who is where: sites, visits, visitors and their hosts, contacts at doors, and use of the people register.

An entry is an event with the result Granted. Person and door ids are compared as exact strings. One door or
person can hold a large share of all events, so events are reduced per door, person or day before they
meet the registers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeworks.functions import events as E
from badgeworks.session import scratch_path

CONTACT_SECONDS = 30
#: About how many contacts one task counts.
CONTACTS_PER_TASK = 500_000
DORMANT_DAYS = 30


def is_open(hours: Column, ts: str = E.TS) -> Column:
    """Whether a site is open, by the JSON text of its opening hours: weekday (mon to sun) → `HH:MM-HH:MM`.

    The start is included, the end is not. A weekday that is not listed is closed; without readable hours
    the answer is null.
    """
    week = F.from_json(hours, "map<string,string>")
    today = F.try_element_at(week, F.lower(F.date_format(ts, "EEE")))
    time = F.date_format(ts, "HH:mm")
    within = (time >= F.substring(today, 1, 5)) & (time < F.substring(today, 7, 5))
    return F.when(week.isNotNull(), F.coalesce(within, F.lit(False)))


def facility_report(ev: DataFrame, doors: DataFrame, facilities: DataFrame) -> DataFrame:
    """Doors, traffic, people, success, denials and activity outside opening hours of every facility.

    Facilities without events have a row too. One more row without an id holds the events and doors
    of no listed facility, so the events add up to all events.
    """
    sites = F.broadcast(facilities.select("facility_id", "facility_name", "operating_hours"))  # a row for each building
    placed = doors.select("door_id", "facility_id").join(sites, "facility_id", "left_semi")
    number = doors.join(sites, "facility_id", "left").groupBy(F.when(F.col("facility_name").isNotNull(), F.col("facility_id")).alias("site")) \
        .agg(F.count("*").alias("doors"))
    closed = ~is_open(F.col("operating_hours"))
    traffic = ev.join(placed, "door_id", "left").join(sites.drop("facility_name"), "facility_id", "left") \
        .groupBy(F.col("facility_id").alias("site")).agg(
            F.count("*").alias("events"), F.count_distinct("person_id").alias("people"), E.count_where(E.is_granted()).alias("granted"),
            E.count_where(E.is_denied()).alias("denied"), E.count_where(closed).alias("outside"))
    none = facilities.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in ("facility_id", "facility_name", "operating_hours")])
    rows = facilities.select("facility_id", "facility_name", "operating_hours").union(none)
    for part in (number, traffic):
        rows = rows.join(part, F.col("facility_id").eqNullSafe(F.col("site")), "left").drop("site")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("doors", "events", "people", "granted", "denied")]
    has_hours = F.from_json("operating_hours", "map<string,string>").isNotNull()
    return rows.select("facility_id", "facility_name", *counts, F.try_divide("granted", "events").alias("success_rate"),
                       F.when(has_hours, F.coalesce("outside", F.lit(0))).alias("outside_hours"))


def visits(ev: DataFrame, doors: DataFrame) -> DataFrame:
    """One row per person, facility and date with entries: the times of the first and the last."""
    days = ev.where(E.is_granted() & F.col("person_id").isNotNull()).groupBy("door_id", "person_id", E.event_date().alias("visit_date")) \
        .agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return days.join(doors.where("facility_id IS NOT NULL").select("door_id", "facility_id"), "door_id") \
        .groupBy("facility_id", "person_id", "visit_date").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def visitors_of(people: DataFrame) -> DataFrame:
    """Ids that are registered as a visitor at least once."""
    return people.where("is_visitor AND person_id IS NOT NULL").select("person_id").distinct()


def site_occupancy(ev: DataFrame, people: DataFrame, doors: DataFrame) -> DataFrame:
    """People and visitors on each site by clock hour, and how many arrive in it.

    A visit lasts from a person's first entry at a facility on a date to the last one, because leaving often
    needs no badge. It counts in every hour that it touches.
    """
    known = visitors_of(people).withColumn("is_visitor", F.lit(True))
    hours = F.sequence(F.hour("first_time"), F.hour("last_time"))
    present = visits(ev, doors).join(known, "person_id", "left") \
        .select("facility_id", "visit_date", "is_visitor", F.hour("first_time").alias("arrival"), F.explode(hours).alias("hour"))
    start = F.col("visit_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))
    return present.groupBy("facility_id", "visit_date", "hour").agg(
        F.count("*").alias("people"), F.count("is_visitor").alias("visitors"), F.count_if(F.col("hour") == F.col("arrival")).alias("arrivals")) \
        .select("facility_id", start.alias("hour_start"), "people", "visitors", "arrivals")


def unaccompanied_visitors(ev: DataFrame, people: DataFrame, doors: DataFrame) -> DataFrame:
    """Entries of visitors without a host (`no_host`) or whose hosts have no entry there that day (`host_absent`).

    A visitor registered several times has every host named there. Blank hosts and the visitor as their own host do
    not count; a host need not be registered.
    """
    visitors = visitors_of(people)
    named = (F.trim("host_person_id") != "") & (F.col("host_person_id") != F.col("person_id"))
    hosts = people.where(F.col("is_visitor") & F.col("person_id").isNotNull() & named).select("person_id", "host_person_id").distinct()
    days = visits(ev, doors).select("facility_id", "person_id", "visit_date")
    met = days.join(hosts, "person_id").join(
        days.withColumnRenamed("person_id", "host_person_id"), ["facility_id", "host_person_id", "visit_date"], "left_semi")
    entries = ev.where(E.is_granted()).select("event_id", "timestamp", "person_id", "door_id", E.event_date().alias("visit_date")) \
        .join(visitors, "person_id").join(doors.where("facility_id IS NOT NULL").select("door_id", "facility_id"), "door_id")
    alone = entries.join(met, ["facility_id", "person_id", "visit_date"], "left_anti")
    hosted = hosts.select("person_id").distinct().withColumn("hosted", F.lit(True))
    return alone.join(hosted, "person_id", "left").select(
        "event_id", "timestamp", "person_id", "door_id", "facility_id", F.when(F.col("hosted"), "host_absent").otherwise("no_host").alias("reason"))


def door_contacts(ev: DataFrame, within_seconds: int = CONTACT_SECONDS) -> DataFrame:
    """Pairs of people who enter the same door strictly less than `within_seconds` apart, and how often.

    Entries are joined by door and time slot, each with its own slot and the next, so a busy door is spread over
    as many groups as it has slots, and no group outgrows what passes a door in that time. Contacts grow faster than
    entries where doors get busier, so their number, known from the entries in each slot, sets that of the tasks that
    count them.
    """
    width = within_seconds * 1_000_000
    entries = ev.where(E.is_granted() & F.col("person_id").isNotNull() & F.col("door_id").isNotNull()) \
        .select("door_id", "person_id", "timestamp", "event_id", E.micros("timestamp").alias("at"))
    spark = ev.sparkSession
    path = scratch_path(spark, "entries")
    entries.write.parquet(path)
    entries = spark.read.schema(entries.schema).parquet(path)
    slot = F.floor(F.col("at") / width)
    # An entry meets about as many others as its slot holds.
    expected = entries.groupBy("door_id", slot.alias("slot")).agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, 1 + expected // CONTACTS_PER_TASK)
    earlier = entries.select("door_id", F.explode(F.array(slot, slot + 1)).alias("slot"), F.struct("at", "event_id", "person_id", "timestamp").alias("a"))
    later = entries.select("door_id", slot.alias("slot"), F.struct("at", "event_id", "person_id").alias("b"))
    ordered = (F.col("a.at") < F.col("b.at")) | ((F.col("a.at") == F.col("b.at")) & (F.col("a.event_id") < F.col("b.event_id")))
    met = earlier.join(later, ["door_id", "slot"]).where(
        ordered & (F.col("b.at") - F.col("a.at") < width) & (F.col("a.person_id") != F.col("b.person_id")))
    return met.select(F.least("a.person_id", "b.person_id").alias("person_a"), F.greatest("a.person_id", "b.person_id").alias("person_b"),
                      "door_id", "a.timestamp") \
        .repartition(tasks, "person_a", "person_b").groupBy("person_a", "person_b").agg(
            F.count("*").alias("contacts"), F.size(F.collect_set("door_id")).cast("long").alias("doors"),
            F.size(F.collect_set(F.to_date("timestamp"))).cast("long").alias("dates"),
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))



def access_review(ev: DataFrame, people: DataFrame, doors: DataFrame, dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Every person of the register or the events: when last seen, which critical doors, and a status.

    The status is the first that applies: `unregistered`, `never_seen`, `dormant` (last seen more than
    `dormant_days` before the newest event) or `active`.
    """
    used = ev.groupBy("person_id", "door_id").agg(F.count("*").alias("events"), F.max("timestamp").alias("last_event"),
                                                  E.count_where(E.is_granted()).alias("entries"))
    newest = used.agg(F.max("last_event").alias("newest"))
    critical = doors.where("is_critical").select("door_id", F.lit(True).alias("critical"))
    seen = used.where("person_id IS NOT NULL").join(critical, "door_id", "left").groupBy("person_id").agg(
        F.sum("events").alias("events"), F.max("last_event").alias("last_event"),
        F.count_if(F.col("critical") & (F.col("entries") > 0)).alias("critical_doors"))
    register = people.where("person_id IS NOT NULL").groupBy("person_id").agg(
        F.max("clearance_level").cast("int").alias("clearance_level"), F.max("last_active").alias("last_active"), F.lit(True).alias("registered"))
    both = register.join(seen, "person_id", "full").crossJoin(F.broadcast(newest)) \
        .withColumn("last_seen", F.greatest("last_event", "last_active"))
    status = F.when(F.col("registered").isNull(), "unregistered").when(F.col("last_seen").isNull(), "never_seen") \
        .when(F.col("last_seen") < F.col("newest") - F.make_dt_interval(F.lit(dormant_days)), "dormant").otherwise("active")
    return both.select("person_id", F.coalesce("registered", F.lit(False)).alias("registered"), "clearance_level",
                       F.coalesce("events", F.lit(0)).alias("events"), "last_seen",
                       F.coalesce("critical_doors", F.lit(0)).alias("critical_doors"), status.alias("status"))


def odd_door_visits(ev: DataFrame, people: DataFrame, since: str) -> DataFrame:
    """Entries from `since` on at a door that neither the person nor a colleague has entered before.

    Colleagues share a department, whatever its case and outer spaces. First entries at the same moment all count.
    Only the first entry of each person and department at a door is compared, not every pair of entries.
    """
    entries = ev.where(E.is_granted() & F.col("person_id").isNotNull() & F.col("door_id").isNotNull()) \
        .select("event_id", "timestamp", "person_id", "door_id")
    first = entries.groupBy("door_id", "person_id").agg(F.min("timestamp").alias("own_first"))
    members = people.select("person_id", F.lower(F.trim("department")).alias("team")).where("team != ''").distinct()
    by_member = first.join(members, "person_id")
    by_team = by_member.groupBy("door_id", "team").agg(F.min("own_first").alias("team_first"))
    preceded = by_member.join(by_team, ["door_id", "team"]).where("team_first < own_first").select("door_id", "person_id").distinct()
    odd = first.where(F.col("own_first") >= F.lit(since).cast("timestamp_ntz")).join(preceded, ["door_id", "person_id"], "left_anti")
    return entries.join(odd.withColumnRenamed("own_first", "timestamp"), ["door_id", "person_id", "timestamp"], "left_semi") \
        .select("event_id", "timestamp", "person_id", "door_id")
