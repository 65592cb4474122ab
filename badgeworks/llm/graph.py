"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the table has it."""
    while name in df.columns:
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """The table with a column that numbers its rows, the same whenever it is read, and that column's name.

    The number comes from a row's file and its place in it, so texts are not copied. Only a table that does not
    come from Parquet files is written first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored(df, "rows")
    name, file = free_name(df, "_row"), free_name(df, "_file")
    # One row for each file; the session's planner lists them all as well.
    files = df.select(F.col("_metadata.file_path").alias(file)).distinct().withColumn(name, F.row_number().over(Window.orderBy(file)).cast("long"))
    rows = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(free_name(df, "_place")))
    number = F.shiftleft(F.col(name), 40) + F.col(rows.columns[-1])
    return rows.join(F.broadcast(files), file).select(*[F.col(f"`{c}`") for c in df.columns], number.alias(name)), name


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: rows (id, component).

    `links` has columns a and b. Every round points the larger neighbours of a node at its smallest
    one, then the node and its smaller neighbours too, until each node points at the smallest of its
    component; the number of rounds grows with the logarithm of a chain's length.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("b", "root"), F.struct(F.col("a").alias("b"), "root"))).alias("e"))
        edges = stored(small.select(F.col("e.b").alias("a"), F.col("e.root").alias("b")).where("a <> b").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
