"""Previous rows, positions and sessions per key without one window partition per key.

A lobby door or a scripted badge can hold a large share of all rows, and a `Window.partitionBy(key)` would put
all of them into one task. Here a key's rows are cut into slices of SLICE_SECONDS. How many swipes one door or
badge can have in that time does not grow with the data. Each slice is ordered by itself and then
continues from a small summary of the slices before it, which joins on the slice's own partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.functions import events as E

SLICE_SECONDS = 3600


def _slice(ts: str) -> Column:
    return F.floor(E.micros(ts) / (SLICE_SECONDS * 1_000_000))


def _continued(rows: DataFrame, key: str, summary: list[Column], before: list[Column]) -> DataFrame:
    """The rows with what `before` derives for their slice from the summaries of the key's earlier slices."""
    slices = rows.groupBy(key, "_slice").agg(*summary)
    return rows.join(slices.select(key, "_slice", *before), [key, "_slice"])


def with_previous(df: DataFrame, key: str, carry: list[str], order: tuple[str, str] = ("timestamp", "event_id"),
                  prefix: str = "prev_") -> DataFrame:
    """Add `prev_<c>` for the order columns and `carry` columns: the previous row of the same key.

    Rows with a null key are dropped. The first row of a key gets nulls.
    """
    ts, tie = order
    cols = list(dict.fromkeys([ts, tie, *carry]))
    rows = df.where(F.col(key).isNotNull()).withColumn("_slice", _slice(ts))
    by_key = Window.partitionBy(key).orderBy("_slice")  # one row per slice of the key
    out = _continued(rows, key, [F.max_by(F.struct(*cols), F.struct(ts, tie)).alias("_last")], [F.lag("_last").over(by_key).alias("_before")])
    w = Window.partitionBy(key, "_slice").orderBy(ts, tie)
    found = F.coalesce(F.lag(F.struct(*cols)).over(w), F.col("_before"))
    return out.withColumn("_previous", found).select("*", *[F.col("_previous")[c].alias(prefix + c) for c in cols]).drop("_previous", "_before", "_slice")


def with_close_previous(df: DataFrame, key: str, carry: list[str], seconds: float, order: tuple[str, str] = ("timestamp", "event_id"),
                        prefix: str = "prev_") -> DataFrame:
    """The rows that come less than `seconds` after the previous row of their key, with `prev_<c>` as in `with_previous`.

    A row also goes to the later slices that begin within `seconds` of it. So each slice holds every previous row that
    counts, the rows are shuffled once, and no summaries of slices are needed. They are sorted by a hash of key and
    slice first, because keys that begin alike are slow to compare.
    """
    ts, tie = order
    cols = list(dict.fromkeys([ts, tie, *carry]))
    width = int(seconds * 1_000_000)
    last = F.floor((E.micros(ts) + width) / (SLICE_SECONDS * 1_000_000))
    rows = df.where(F.col(key).isNotNull()).withColumn("_slice", F.explode(F.sequence(_slice(ts), last)))
    w = Window.partitionBy(F.xxhash64(key, "_slice"), key, "_slice").orderBy(ts, tie)
    out = rows.withColumn("_previous", F.lag(F.struct(*cols)).over(w)) \
        .where((F.col("_slice") == _slice(ts)) & (E.micros(ts) - E.micros(F.col("_previous")[ts]) < width))
    return out.select("*", *[F.col("_previous")[c].alias(prefix + c) for c in cols]).drop("_previous", "_slice")


def with_sequence(df: DataFrame, key: str, order: tuple[str, str] = ("timestamp", "event_id")) -> DataFrame:
    """Add `seq`, the position of the row within its key from 1; rows with a null key are dropped."""
    rows = df.where(F.col(key).isNotNull()).withColumn("_slice", _slice(order[0]))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    out = _continued(rows, key, [F.count("*").alias("_n")], [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")])
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    return out.withColumn("seq", F.col("_before") + F.row_number().over(w)).drop("_before", "_slice")


def gap_seconds(prev: str = "prev_timestamp", cur: str = "timestamp"):
    """Fractional seconds from the previous row, null for a key's first row."""
    return (E.micros(cur) - E.micros(prev)) / 1e6


def sessionized(df: DataFrame, key: str, gap_us: int, order: tuple[str, str] = ("timestamp", "event_id"),
                counted: tuple[str, ...] = ()) -> DataFrame:
    """Number the sessions of each key: a row starts one when its gap to the key's previous row
    is strictly over `gap_us` microseconds (the key's first row always does).

    Adds `run` (session number from 1) and `run_<c>` (running count of the
    boolean column c, the row included) for each name in `counted`.
    """
    ts, tie = order
    w = Window.partitionBy(key, "_slice").orderBy(ts, tie)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.where(F.col(key).isNotNull()).withColumn("_slice", _slice(ts))
    rows = rows.withColumn("_starts", F.coalesce((E.micros(ts) - E.micros(F.lag(ts).over(w)) > F.lit(gap_us)).cast("long"), F.lit(0)))
    slices = rows.groupBy(key, "_slice").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_starts").alias("_inner"),
                                             *[F.count_if(c).alias(f"_n_{c}") for c in counted])
    by_key = Window.partitionBy(key).orderBy("_slice")  # one row per slice of the key
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    apart = E.micros("_first") - E.micros(F.lag("_last").over(by_key)) > F.lit(gap_us)
    slices = slices.withColumn("_opens", F.coalesce(apart, F.lit(True)).cast("long"))
    slices = slices.select(key, "_slice", (F.col("_opens") + F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(earlier), F.lit(0))).alias("_before"),
                           *[F.coalesce(F.sum(f"_n_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in counted])
    out = rows.join(slices, [key, "_slice"]).withColumn("run", F.col("_before") + F.sum("_starts").over(running))
    for c in counted:
        out = out.withColumn(f"run_{c}", F.col(f"_before_{c}") + F.sum(F.col(c).cast("long")).over(running))
    return out.drop("_slice", "_starts", "_before", *[f"_before_{c}" for c in counted])
