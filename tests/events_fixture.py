"""Small made-up event tables for the tests (ids, names and times are invented)."""

from __future__ import annotations

import datetime as dt
import random

from badgeworks.tables import RAW_EVENT_SCHEMA

T0 = dt.datetime(2024, 1, 15, 7, 0, 0)


def raw_rows(n: int = 400, seed: int = 7, hot_share: float = 0.35) -> list[tuple]:
    """Raw feed rows: a hot person and door, repeats, re-sends, null ids, nulls and odd results."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < hot_share
        person = "EMP0001" if hot else rnd.choice(["EMP0002", "EMP0003", "VIS001", "TMP9", None, "emp0002 "])
        door = "HQ_lobby_L1_main_entrance" if hot else rnd.choice(["office_3F_main", "server_room_door",
                                                                    "fire_escape", None, "device_F01A"])
        ts = T0 + dt.timedelta(minutes=rnd.choice([0, 0, 1, 5, 29, 30, 31, 45, 90, 600, 1440 * 2, 1440 * 3]) * (i % 7),
                               seconds=rnd.choice([0, 10, 29, 30, 31]), microseconds=rnd.choice([0, 500]))
        if i % 97 == 0:
            ts = None
        result = rnd.choice(["Granted", "Granted", "Denied", "Access Granted", "Timeout", "Error", " granted ",
                             "Unknown", None])
        badge = rnd.choice(["Valid", "Valid", "Invalid", "Expired", None])
        eid = None if i % 41 == 0 else f"E{i // 2 if i % 13 == 0 else i:05d}"
        rows.append((eid, ts, person, door, "B1", result, badge, rnd.choice([0.5, 45.0, 9999.0, None]),
                     rnd.choice([True, False, None]), rnd.choice(["normal", "normal", "offline", None]),
                     None, f"export_{i % 3}.csv", (ts or T0) + dt.timedelta(minutes=3 + i % 5)))
    rows += rows[:5]  # exact repeats, as if a file was loaded twice
    return rows


def raw_frame(spark, n: int = 400, seed: int = 7):
    return spark.createDataFrame(raw_rows(n, seed), RAW_EVENT_SCHEMA)
