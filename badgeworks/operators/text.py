"""Text-cell operators: safe display names and unsafe-input scanning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeworks.functions import text as X

# Numeric severity ranks, so that the worst kind wins by `greatest`.
SEVERITY_RANK = {"low": 1, "medium": 2, "high": 3, "critical": 4}


def clean_text(people: DataFrame) -> DataFrame:
    """Display-safe names: control marks removed, trimmed, truncated; Japanese script flagged."""
    clean = X.clean_display(F.col("name"))
    return people.select("person_id", "name", clean.alias("clean_name"),
                         X.has_japanese(clean).alias("has_japanese"))


def text_cells(tables: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    """Unpivot text columns of several tables into (source, row_key, column_name, text)."""
    parts = []
    for source, df, key, cols in tables:
        parts.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(source).alias("source"), F.col(key).cast("string").alias("row_key"),
                     F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text")) for c in cols
        ])).alias("s")).select("s.*"))
    return reduce(lambda a, b: a.unionByName(b), parts).where(F.col("text").isNotNull())


def scan_unsafe_text(cells: DataFrame, preset: str = "input") -> DataFrame:
    """Flag SQL injection, script and path-traversal attempts in text cells.

    severity is 'high' for SQL injection, 'medium' for scripts or paths, else 'low'; `issues` names the
    failed checks; `sanitized` is the HTML-escaped copy with NULs removed. `preset` picks the set of
    checks: `input` or the stricter `validator`.
    """
    found = [X.failed_checks(F.col("text"), checks) for checks in X.CHECK_SETS[preset]]
    sql, script, path = (F.size(f) > 0 for f in found)
    issues = F.concat(*[F.transform(f, lambda name: F.concat(F.lit(f"{kind}: "), name)) for kind, f in zip(("sql", "script", "path"), found)])
    return cells.select(
        "source", "row_key", "column_name",
        sql.alias("sql_injection"), script.alias("script"), path.alias("path_traversal"), (~(sql | script | path)).alias("valid"),
        F.when(sql, "high").when(script | path, "medium").otherwise("low").alias("severity"), issues.alias("issues"),
        X.html_escape(F.col("text")).alias("sanitized"))
