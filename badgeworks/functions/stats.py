"""Statistics over DataFrames that stay distributed.

Exact linearly interpolated quantiles are computed from a histogram of the
values (value -> multiplicity) instead of collecting all values into one
aggregation buffer: the histogram of per-entity counts is small even when the
entities number in the billions. Population statistics are one-row aggregates
that are broadcast back to the rows they score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def z_star(sensitivity: float = 0.95) -> float:
    """Normal quantile of the sensitivity (1.6448536 at 0.95)."""
    return NormalDist().inv_cdf(sensitivity)


def quantiles(df: DataFrame, col: str, probs: dict[str, float]) -> DataFrame:
    """One row with a linearly interpolated quantile column per name in `probs`.

    Null values are ignored. An empty input gives nulls.
    """
    hist = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    # A window over the histogram, not over rows: its size is the number of distinct values.
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn("prev", F.col("cum") - F.col("c"))
    total = F.sum("c").over(Window.partitionBy(F.lit(1)))
    hist = hist.withColumn("n", total)
    aggs = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        aggs += [
            F.max(F.when(F.col("prev") <= lo, F.col("v"))).alias(f"{name}__lo"),
            F.max(F.when(F.col("prev") <= hi, F.col("v"))).alias(f"{name}__hi"),
            F.max(h - lo).alias(f"{name}__f"),
        ]
    out = hist.agg(*aggs)
    cols = []
    for name in probs:
        lo, hi, f = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__f")
        cols.append((lo + f * (hi - lo)).cast("double").alias(name))
    return out.select(*cols)


def _bin(value: Column, digits: int) -> Column:
    """The first `digits` significant digits of a number with its sign and magnitude, in the order of the numbers."""
    size = F.abs(value)
    # Zero and infinities have no digits, and NaN comes last.
    sign = F.when(F.isnan(value), 3).when(size == float("inf"), F.signum(value) * 2).otherwise(F.signum(value)).cast("int")
    exponent = F.when(F.abs(sign) == 1, F.greatest(F.floor(F.log10(size)), F.lit(-300))).otherwise(F.lit(0))
    first = F.when(F.abs(sign) == 1, F.floor(value / F.pow(F.lit(10.0), exponent) * float(10 ** (digits - 1)))).otherwise(F.lit(0))
    return F.struct(sign.alias("sign"), (sign * exponent).cast("long").alias("exponent"), first.cast("long").alias("first"))


def values_at(df: DataFrame, by: str, value: str, places: dict[str, Callable[[Column], Column]], digits: tuple[int, ...] = (4, 8)) -> DataFrame:
    """One row per `by` with the values at some places of its sorted values; ties and nulls as in a sorted list without nulls.

    `places` maps a column name to a function from the number of values to a place, counted from 0. The values are
    first counted by their leading digits. Only those in the bin that holds the place are counted by more digits,
    and at last by value, so that no task sees all values of a group and the result is exact.
    """
    everything = df.where(F.col(value).isNotNull()).select(F.col(by).alias("_by"), F.col(value).cast("double").alias("_v"))
    rows, chosen = everything, None
    for level, n in enumerate((*digits, None)):
        key = F.col("_v") if n is None else _bin(F.col("_v"), n)
        if chosen is not None:
            # A few rows for each group: one bin for each place.
            rows = everything.withColumn("_bin", _bin(F.col("_v"), digits[level - 1])).join(F.broadcast(chosen), ["_by", "_bin"]).drop("_bin")
        groups = ["_by"] if chosen is None else ["_by", "_name", "_place"]
        counts = rows.groupBy(*groups, key.alias("_bin")).agg(F.count("*").alias("_n"))
        order = Window.partitionBy(*groups[:2]).orderBy("_bin")
        counts = counts.withColumn("_upto", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        if chosen is None:
            size = F.sum("_n").over(Window.partitionBy("_by"))
            wanted = F.array(*[F.struct(F.lit(name).alias("_name"), place(F.col("_size")).cast("long").alias("_place")) for name, place in places.items()])
            counts = counts.withColumn("_size", size).withColumn("_w", F.explode(wanted)).select("_by", "_bin", "_n", "_upto", "_w.*")
        before = F.col("_upto") - F.col("_n")
        chosen = counts.where((before <= F.col("_place")) & (F.col("_place") < F.col("_upto"))) \
            .select("_by", "_name", (F.col("_place") - before).alias("_place"), "_bin")
    return chosen.groupBy(F.col("_by").alias(by)).agg(*[F.max(F.when(F.col("_name") == name, F.col("_bin"))).alias(name) for name in places])


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach a one-row DataFrame of population statistics to every row."""
    return df.crossJoin(F.broadcast(scalars))


def entropy_bits(p: Column) -> Column:
    """Summand -p·log2(p) of an entropy; use inside `sum`."""
    return -p * F.log2(p)


def ks_pvalue(lam: Column, terms: int = 100) -> Column:
    """Limiting Kolmogorov distribution: 2·Σ(−1)^(j−1)·exp(−2j²λ²), clamped to 0–1, 1 for λ < 0.2.

    The series is one higher-order `aggregate` over j = 1…terms, so the
    expression stays small enough for whole-stage code generation.
    """
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, F.lit(2.0)).otherwise(F.lit(-2.0)) * F.exp(-2.0 * j * j * lam * lam))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), series)))


LOG2_24 = math.log2(24)
LOG2_7 = math.log2(7)
