"""Old rows move to the archive whole, once, and only with a complete commit."""

import datetime as dt
import os
import tempfile

import pytest
from badgeworks.sources import retention, saves

CUT = dt.datetime(2024, 3, 1)


@pytest.fixture()
def stored(spark):
    """Two saves of made-up log rows: an old one with a repeated row and a row exactly at the limit, and a new one."""
    table = tempfile.mkdtemp(prefix="retained-")
    old = spark.createDataFrame([("a", CUT - dt.timedelta(days=3)), ("a", CUT - dt.timedelta(days=3)),
                                 ("b", CUT - dt.timedelta(microseconds=1)), ("c", CUT)], "name string, timestamp timestamp_ntz")
    retention.add(old, table)
    retention.add(spark.createDataFrame([("d", CUT + dt.timedelta(days=1)), ("e", None)], old.schema), table)
    return table, old.schema


def names(spark, table, schema, archived):
    return sorted(r["name"] for r in retention.read(spark, table, schema, archived).collect())


def test_rows_move_once(spark, stored):
    table, schema = stored
    newest = saves.live_saves(spark, table)[-1]
    retention.archive(spark, table, schema, str(CUT))
    assert names(spark, table, schema, True) == ["a", "a", "b"] and names(spark, table, schema, False) == ["c", "d", "e"]
    live = saves.live_saves(spark, table)
    assert newest in live  # a save without old rows is not rewritten
    retention.archive(spark, table, schema, str(CUT))
    assert saves.live_saves(spark, table) == live


def test_a_run_that_stops_before_its_commit_changes_nothing(spark, stored):
    table, schema = stored
    retention.read(spark, table, schema).selectExpr("*", "true AS archived").write.parquet(os.path.join(table, "rows", "unfinished"))
    assert names(spark, table, schema, True) == [] and len(names(spark, table, schema, False)) == 6
    retention.archive(spark, table, schema, str(CUT))
    assert names(spark, table, schema, True) == ["a", "a", "b"] and names(spark, table, schema, False) == ["c", "d", "e"]


def test_an_empty_table_has_nothing_to_move(spark, stored):
    table = tempfile.mkdtemp(prefix="retained-")
    retention.archive(spark, table, stored[1], str(CUT))
    assert saves.live_saves(spark, table) == []
