"""Append-only tables whose readers see whole saves only.

Every save is a Parquet folder of its own. Once it is complete, its name goes into the table's commit list,
and readers take the folders named there. A save that stopped half-way is never read, and readers and
writers need no locks. Merging many small saves writes one new save that replaces them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: An append that makes more saves than this merges them.
MOST_SAVES = 64


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path` whose writers have finished."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if fs.exists(jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS")))


def live_saves(spark: SparkSession, table: str) -> list[str]:
    """Names of the saves that make up the table, oldest first.

    Where two merges replaced the same saves, the earlier merge counts.
    """
    commits = os.path.join(table, "commits")
    if not path_exists(spark, commits):
        return []
    live: dict[str, None] = {}
    for save, replaces in sorted(tuple(r) for r in spark.read.schema("save string, replaces array<string>").json(commits).collect()):
        if all(r in live for r in replaces):
            for r in replaces:
                del live[r]
            live[save] = None
    return list(live)


def save_name() -> str:
    """A new name; later ones sort behind earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


def append(rows: DataFrame, table: str, replaces: tuple[str, ...] = (), alone: bool = False) -> str:
    """Add rows to the table as one save, which readers see once it is complete; returns its name.

    Saves that each stand `alone`, such as those of a stored model, are never merged.
    """
    spark = rows.sparkSession
    save = save_name()
    rows.write.parquet(os.path.join(table, "rows", save))
    spark.createDataFrame([(save, list(replaces))], "save string, replaces array<string>").coalesce(1) \
        .write.mode("append").json(os.path.join(table, "commits"))
    if not replaces and not alone and len(live_saves(spark, table)) > MOST_SAVES:
        merge(spark, table, rows.schema)
    return save


def read(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the table's complete saves; none if it has no save yet."""
    live = live_saves(spark, table)
    return read_some(spark, table, schema, live) if live else spark.createDataFrame([], schema)


def read_some(spark: SparkSession, table: str, schema: T.StructType | str, names: list[str]) -> DataFrame:
    """The rows of the named saves."""
    return spark.read.schema(schema).parquet(*[os.path.join(table, "rows", s) for s in names])


def read_one(spark: SparkSession, table: str, schema: T.StructType | str, save: str | None = None) -> DataFrame:
    """The rows of one save, the newest unless named: for tables such as stored models, where each save stands alone."""
    save = save or live_saves(spark, table)[-1]
    return spark.read.schema(schema).parquet(os.path.join(table, "rows", save))


def merge(spark: SparkSession, table: str, schema: T.StructType | str) -> None:
    """Rewrite all saves as one. The folders of the old ones stay for readers that have begun with them."""
    live = live_saves(spark, table)
    if len(live) > 1:
        append(read(spark, table, schema), table, replaces=tuple(live))
