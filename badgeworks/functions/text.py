"""Text rules: display cleaning, unsafe-input patterns and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Checks for unsafe text by kind. A check asks for the syntax that an attack needs, not for single
# words, so "please select a door" or "update & restart" stay valid. Names appear in the results.
SQL_CHECKS = {
    "closing quote with a condition": r"['\"]\s*\)*\s*(or|and)\b[^=<>]{0,40}(=|<|>|\blike\b)",
    "second statement": r";\s*(select|insert|update|delete|drop|alter|create|truncate|grant|exec(ute)?|shutdown)\b",
    "joined query": r"\bunion\s+(all\s+)?select\b",
    "comment after a quote": r"['\"]\s*\)*\s*;?\s*(--|#|/\*)",
    "whole statement": r"^\s*(select\b.+\bfrom\b|insert\s+into\b|update\b.+\bset\b.+=|delete\s+from\b|drop\s+(table|database|view|user)\b)",
}
SCRIPT_CHECKS = {
    "active element": r"<\s*/?\s*(script|iframe|object|embed|svg|applet|meta|base)\b",
    "event handler": r"<[^>]+\son[a-z]{3,}\s*=",
    "script address": r"\b(javascript|vbscript|livescript)\s*:|\bdata\s*:\s*text/html",
}
PATH_CHECKS = {
    "parent folder": r"(^|[^.])(\.|%2e){2}([/\\]|%2f|%5c)",
    "encoded twice": r"%25(2e|2f|5c)",
}
# The stricter set also rejects what is harmless in prose but has no place in a form field.
STRICT_SQL_CHECKS = SQL_CHECKS | {"comment": r"--|/\*|\*/", "server procedure": r"\b(xp|sp)_[a-z]+"}
CHECK_SETS = {
    "input": (SQL_CHECKS, SCRIPT_CHECKS, PATH_CHECKS),
    "validator": (STRICT_SQL_CHECKS, SCRIPT_CHECKS, PATH_CHECKS),
}
# HTML escapes, applied in this order ('&' first so later entities stay intact).
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"), ("/", "&#x2F;")]


def failed_checks(text: Column, checks: dict[str, str]) -> Column:
    """Names of the checks whose pattern occurs in `text`, whatever its case."""
    return F.filter(F.array(*[F.when(text.rlike("(?is)" + p), F.lit(name)) for name, p in checks.items()]), lambda x: x.isNotNull())


def html_escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\u0000"), F.lit(""))
    for char, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def clean_display(text: Column, limit: int = 100) -> Column:
    """Null to '', no NUL or BOM, trimmed, at most `limit` code points (with '...')."""
    t = F.coalesce(text, F.lit(""))
    t = F.replace(F.replace(t, F.lit("\u0000"), F.lit("")), F.lit("﻿"), F.lit(""))
    t = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    return F.when(F.char_length(t) > limit, F.concat(F.substring(t, 1, limit - 3), F.lit("..."))).otherwise(t)


def has_japanese(text: Column) -> Column:
    return text.rlike("[぀-ヿ一-龯]")
