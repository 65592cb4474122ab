"""Row numbers over a whole table in a given order, with no task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.llm.graph import stored

#: `monotonically_increasing_id` holds the partition above this bit and the row within it below.
ROW_BITS = 33


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """The rows with their number, from 1, in `order` in the column `name`.

    Ranges of the order are sorted side by side; each adds the number of rows in the ranges before it.
    Rows that `order` does not tell apart are numbered in any order.
    """
    runs = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted")
    run = F.shiftright("_place", ROW_BITS)
    sizes = runs.groupBy(run.alias("_run")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    before = sizes.select("_run", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return runs.join(F.broadcast(before), run == F.col("_run")).select(*df.columns, number.alias(name))
