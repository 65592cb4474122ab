"""Door intelligence: attributes inferred from device names, confirmed
mappings layered over them, and door-register enrichment of events.

The rules run as column expressions over the distinct doors of an event
table (a `distinct` on `door_id`, combined map-side), so the cost is one
aggregation however many events each door has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import doors as D

ROLE_COLUMNS = ["is_entry", "is_exit", "is_elevator", "is_stairwell", "is_fire_escape"]
# Security-level shift of the site profiles.
PROFILE_SHIFT = {"high_security": 20, "low_security": -20}


def distinct_doors(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("door_id").isNotNull()).select("door_id").distinct()


def infer_floor(ev: DataFrame) -> DataFrame:
    """Floor number of each door from its device name, by ordered patterns."""
    floor, matched = D.infer_floor(F.col("door_id"))
    return distinct_doors(ev).select("door_id", floor.cast("int").alias("floor"), matched.alias("floor_matched"))


def infer_security_level(ev: DataFrame) -> DataFrame:
    """Security level 1–10 of each door from keywords in its device name."""
    level, matched = D.infer_security_level(F.col("door_id"))
    return distinct_doors(ev).select("door_id", level.cast("int").alias("security_level"),
                                     matched.alias("level_matched"))


def infer_roles(ev: DataFrame) -> DataFrame:
    """Entry, exit, elevator, stairwell and fire-escape flags of each door."""
    flags = D.role_flags(F.col("door_id"))
    return distinct_doors(ev).select("door_id", *[flags[c].alias(c) for c in ROLE_COLUMNS])


def door_display_name(ev: DataFrame) -> DataFrame:
    """Readable display name of each door."""
    return distinct_doors(ev).select("door_id", D.display_name(F.col("door_id")).alias("display_name"))


def door_catalog(ev: DataFrame, profile: str = "default") -> DataFrame:
    """All doors with inferred floor, level, roles, display name and a confidence.

    A `high_security` or `low_security` profile moves the level by ± 20,
    clamped to 0–100 (the shift is applied to the 1–10 scale as it is).
    """
    n = F.col("door_id")
    floor, fm = D.infer_floor(n)
    level, lm = D.infer_security_level(n)
    shift = PROFILE_SHIFT.get(profile, 0)
    if shift:
        level = F.least(F.lit(100), F.greatest(F.lit(0), level + shift))
    flags = D.role_flags(n)
    other = ~(flags["is_entry"] | flags["is_exit"] | flags["is_elevator"] | flags["is_stairwell"]
              | flags["is_fire_escape"])
    conf = F.lit(0.5) + F.when(fm, 0.2).otherwise(-0.1) + F.when(lm, 0.2).otherwise(-0.1) \
        + F.when(n.rlike(D.WING_PATTERN), 0.15).otherwise(0.0)
    conf = F.least(F.lit(0.95), F.greatest(F.lit(0.3), conf))
    return distinct_doors(ev).select(
        "door_id", floor.cast("int").alias("floor"), level.cast("int").alias("security_level"),
        *[flags[c].alias(c) for c in ROLE_COLUMNS], other.alias("is_other"),
        D.display_name(n).alias("display_name"), conf.alias("confidence"))


# How restricted the rooms behind doors are, from open to closed (0-100); a name's last match counts.
ROOM_LEVELS = [("reception", 10), ("parking", 15), ("main entrance", 20), ("elevator", 30), ("stair", 30), ("meeting", 35),
               ("dock", 45), ("office", 50), ("exit", 55), ("lab", 70), ("clean room", 75), ("suite", 75), ("security", 80),
               ("data room", 90), ("server", 90), ("vault", 100)]


def room_level(name: Column) -> tuple[Column, Column]:
    """(level, words): the level of the most restricted room that a door name mentions, null if none, and how many it mentions."""
    plain = F.regexp_replace(F.lower(name), "[_-]+", " ")
    hits = [F.when(plain.contains(word), level) for word, level in ROOM_LEVELS]
    return F.greatest(*hits), sum(hit.isNotNull().cast("int") for hit in hits)


def classify_doors_by_usage(ev: DataFrame, profile: str = "default") -> DataFrame:
    """Role flags, a level of 0-100 by the room, and a confidence per door.

    The confidence (0-100) grows with the words that the name gives and with the logarithm of the door's
    events. Names without a known room have level 50.
    """
    doors = ev.where(F.col("door_id").isNotNull()).groupBy("door_id").agg(F.count(F.lit(1)).alias("events"))
    flags = D.role_flags(F.regexp_replace("door_id", "_", " "))
    level, words = room_level(F.col("door_id"))
    level = F.least(F.lit(100), F.greatest(F.lit(0), F.coalesce(level, F.lit(50)) + PROFILE_SHIFT.get(profile, 0)))
    evidence = words + F.log10(F.col("events") + 1)
    return doors.select("door_id", "events", *[flags[c].alias(c) for c in ROLE_COLUMNS], (~F.greatest(*flags.values())).alias("is_other"),
                        level.cast("int").alias("security_level"), F.round(100 * (1 - F.exp(-evidence / 2))).cast("int").alias("confidence"))


def confirmed_devices(history: DataFrame) -> DataFrame:
    """Every confirmed door attribute set of the mapping history, with its save time and list position."""
    return history.select("saved_at", F.posexplode("devices").alias("pos", "d")).select(
        "saved_at", "pos", "d.*")


def resolve_door_attributes(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Manual edits beat confirmed learned values, which beat inferred ones, per attribute."""
    attrs = ["floor_number", "security_level", "is_entry", "is_exit", "is_elevator", "is_stairwell", "is_fire_escape"]
    dev = confirmed_devices(history).where(F.col("door_id").isNotNull())
    edited = F.col("manually_edited").eqNullSafe(True)
    latest = F.struct("saved_at", "pos")
    pick = dev.groupBy("door_id").agg(
        F.max_by(F.struct(*attrs), F.when(edited, latest)).alias("edit"),
        F.max(F.when(edited, F.lit(True))).alias("has_edit"),
        F.max_by(F.struct(*attrs), F.when(~edited, latest)).alias("learned"),
        F.max(F.when(~edited, F.lit(True))).alias("has_learned"))
    c = catalog.withColumnRenamed("floor", "floor_number").join(pick, "door_id", "left")

    def layered(a: str):
        e = F.when(F.col("has_edit"), F.col("edit")[a])
        lr = F.when(F.col("has_learned"), F.col("learned")[a])
        return F.coalesce(e, lr, F.col(a))

    manual = F.coalesce(F.col("has_edit"), F.lit(False))
    return c.select("door_id", *[layered(a).cast("int" if a in ("floor_number", "security_level") else "boolean")
                                 .alias(a) for a in attrs],
                    manual.alias("manually_edited"), F.when(~manual, F.col("confidence")).alias("confidence"))


def enrich_events(ev: DataFrame, doors: DataFrame) -> DataFrame:
    """Attach door register attributes to every event (exact door_id; no match gives nulls).

    The register is de-duplicated on door_id first so the join can never
    multiply events; Spark broadcasts it when its measured size allows.
    """
    reg = doors.select("door_id", "door_name", "facility_id", "door_type", "is_critical", "required_clearance",
                       "layer").where(F.col("door_id").isNotNull()).dropDuplicates(["door_id"])
    return ev.join(reg, "door_id", "left").select(
        "event_id", "timestamp", "person_id", "door_id", "access_result", "badge_status", "door_name",
        "facility_id", "door_type", "is_critical", "required_clearance", "layer")


# A floor mark is a number of one or two digits with F, L, "floor" or "level" directly before or after it.
FLOOR_MARK = r"(?<![a-z0-9])(?:(?:floor|level|f|l) ?0*([1-9]\d?)(?!\d)|0*([1-9]\d?) ?(?:floor|f)(?![a-z0-9]))"


def marked_floor(name: Column) -> Column:
    """The first floor mark of a door name if it is within 1-50, else null."""
    plain = F.regexp_replace(F.lower(name), "[_-]+", " ")
    floor = F.concat(F.regexp_extract(plain, FLOOR_MARK, 1), F.regexp_extract(plain, FLOOR_MARK, 2)).try_cast("int")
    return F.when(floor.between(1, 50), floor)


def classify_devices(devices: DataFrame) -> DataFrame:
    """Floor, role flags, level of 0-10 and confidence of each distinct name in column `device`.

    The confidence is the share of the three that the name tells: its floor, a role and a known room.
    Names without a known room have level 5.
    """
    name = F.col("device")
    floor, (level, _), flags = marked_floor(name), room_level(name), D.role_flags(F.regexp_replace(name, "_", " "))
    told = [floor.isNotNull(), F.greatest(*flags.values()), level.isNotNull()]
    return devices.where(F.trim("device") != "").select("device").distinct().select(
        "device", floor.alias("floor_number"), *[flags[c].alias(c) for c in ROLE_COLUMNS],
        F.coalesce(F.round(level / 10), F.lit(5)).cast("int").alias("security_level"), (sum(t.cast("int") for t in told) / 3).alias("confidence"))


FLOOR_DETECTOR_WEIGHTS = {"cells": 0.4, "door_ids": 0.3, "locations": 0.2, "numbers": 0.1}


def estimate_floors(doors: DataFrame, ev: DataFrame) -> DataFrame:
    """Number of floors per facility from four weighted detectors.

    * cells: floor marks in door names and ids (weight 0.4);
    * door_ids: the ordered device-name floor rules over event doors (0.3);
    * locations: the register's `floor` column (0.2; 'G' is ground, 'B…' basement);
    * numbers: bare numbers of one or two digits in door ids (0.1).
    Each gives (highest floor, confidence = share of doors with a reading).
    The best weighted confidence wins, × 1.2 (at most 0.95) when two agree.
    """
    reg = doors.select("door_id", F.coalesce("facility_id", F.lit("unknown")).alias("facility_id"), "door_name",
                       "floor")
    seen = ev.where(F.col("door_id").isNotNull()).select("door_id").distinct()
    d = seen.join(reg, "door_id", "left").fillna({"facility_id": "unknown"})
    floor_id, fm = D.infer_floor(F.col("door_id"))
    cell_floor = F.coalesce(marked_floor(F.col("door_name")), marked_floor(F.col("door_id")))
    loc = F.when(F.upper(F.col("floor")) == "G", F.lit(0)).when(F.col("floor").rlike("^[0-9]+$"),
                                                                 F.col("floor").try_cast("int"))
    nums = F.array_max(F.filter(F.transform(F.regexp_extract_all(F.col("door_id"), F.lit(r"(?<![0-9])([0-9]{1,2})(?![0-9])"), 1),
                                            lambda x: x.try_cast("int")), lambda v: (v >= 1) & (v <= 50)))
    d = d.select("facility_id", cell_floor.alias("cells"), F.when(fm, floor_id).alias("door_ids"),
                 loc.alias("locations"), nums.alias("numbers"))
    aggs = [F.count(F.lit(1)).alias("_doors")]
    for k in FLOOR_DETECTOR_WEIGHTS:
        aggs += [F.max(k).alias(f"{k}_floor"), F.count(k).alias(f"{k}_n")]
    g = d.groupBy("facility_id").agg(*aggs)
    det = F.array(*[F.struct(F.lit(k).alias("detector"), F.col(f"{k}_floor").alias("floors"),
                             (F.col(f"{k}_n") / F.col("_doors")).alias("confidence"),
                             (F.lit(w) * F.col(f"{k}_n") / F.col("_doors")).alias("weighted"))
                    for k, w in FLOOR_DETECTOR_WEIGHTS.items()])
    g = g.withColumn("_det", F.filter(det, lambda x: x["floors"].isNotNull()))
    best = F.try_element_at(F.array_sort(F.transform("_det", lambda x: F.struct(
        (-x["weighted"]).alias("nw"), x["detector"].alias("detector"), x["floors"].alias("floors"),
        x["confidence"].alias("confidence")))), F.lit(1))
    g = g.withColumn("_best", best)
    agree = F.size(F.filter("_det", lambda x: x["floors"] == F.col("_best")["floors"])) >= 2
    conf = F.when(agree, F.least(F.lit(0.95), F.col("_best")["confidence"] * 1.2)).otherwise(F.col("_best")["confidence"])
    return g.select("facility_id", F.col("_doors").alias("doors"), F.col("_best")["floors"].alias("floors"),
                    F.col("_best")["detector"].alias("detector"), conf.alias("confidence"), agree.alias("detectors_agree"))
