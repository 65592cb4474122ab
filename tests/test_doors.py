"""Door-name rules against the documented example names."""

import pytest

from badgeworks.operators import doors

NAMES = ["lobby_L1_door", "office_3F_main", "floor_2_entrance", "5_server_room", "basement_door", "office_201_door",
         "device_F01A", "device_F12B", "lobby_entrance", "office", "server_room_door", "executive_suite", "elevator_1",
         "vault_door", "main_entrance", "emergency_exit", "fire_escape", "office_201", "server-room_3F",
         "office_3F_entrance", "device_123"]


@pytest.fixture(scope="module")
def catalog(spark):
    ev = spark.createDataFrame([(n,) for n in NAMES] + [(None,)], "door_id string")
    return {r["door_id"]: r for r in doors.door_catalog(ev).collect()}


@pytest.mark.parametrize("name,floor", [("lobby_L1_door", 1), ("office_3F_main", 3), ("floor_2_entrance", 2),
                                        ("5_server_room", 5), ("basement_door", 1), ("office_201_door", 1),
                                        ("device_F01A", 1), ("device_F12B", 12)])
def test_floor(catalog, name, floor):
    assert catalog[name]["floor"] == floor


@pytest.mark.parametrize("name,level", [("lobby_entrance", 4), ("office", 5), ("server_room_door", 9),
                                        ("executive_suite", 6), ("elevator_1", 3), ("vault_door", 5)])
def test_security_level(catalog, name, level):
    assert catalog[name]["security_level"] == level


def test_roles(catalog):
    assert catalog["main_entrance"]["is_entry"]
    assert catalog["emergency_exit"]["is_exit"]
    assert catalog["elevator_1"]["is_elevator"]
    assert catalog["fire_escape"]["is_exit"] and catalog["fire_escape"]["is_fire_escape"]
    assert catalog["vault_door"]["is_other"]


@pytest.mark.parametrize("name,display", [("lobby_L1_door", "Lobby L 1 Door"), ("office_201", "Office 201"),
                                          ("server-room_3F", "Server Room 3f"),
                                          ("device_F01A", "device_Floor 1 Wing A")])
def test_display_name(catalog, name, display):
    assert catalog[name]["display_name"] == display


def test_confidence_bounds_and_order(catalog):
    assert catalog["office_3F_entrance"]["confidence"] > catalog["device_123"]["confidence"]
    assert all(0.3 <= r["confidence"] <= 0.95 for r in catalog.values())
    assert None not in catalog


def test_resolve_prefers_edit_then_learned(spark):
    ev = spark.createDataFrame([("office_3F_main",), ("fire_escape",), ("elevator_1",)], "door_id string")
    cat = doors.door_catalog(ev)
    dev = "struct<door_id:string,floor_number:int,security_level:int,is_entry:boolean,is_exit:boolean," \
          "is_elevator:boolean,is_stairwell:boolean,is_fire_escape:boolean,manually_edited:boolean>"
    import datetime as dt
    hist = spark.createDataFrame([
        (dt.datetime(2024, 4, 1), [("office_3F_main", 7, None, None, None, None, None, None, False)]),
        (dt.datetime(2024, 4, 2), [("office_3F_main", None, 2, None, None, None, None, None, True),
                                   ("fire_escape", 9, None, None, None, None, None, None, None)]),
    ], f"saved_at timestamp_ntz, devices array<{dev}>")
    out = {r["door_id"]: r for r in doors.resolve_door_attributes(cat, hist).collect()}
    assert out["office_3F_main"]["floor_number"] == 7 and out["office_3F_main"]["security_level"] == 2
    assert out["office_3F_main"]["manually_edited"] and out["office_3F_main"]["confidence"] is None
    assert out["fire_escape"]["floor_number"] == 9 and not out["fire_escape"]["manually_edited"]
    assert out["elevator_1"]["floor_number"] == 1 and out["elevator_1"]["confidence"] is not None
