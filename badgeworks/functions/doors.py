"""Door-name rules as column expressions: floor, security level, roles and
display name inferred from a device name such as `B01007_office_3F_main`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor patterns, tried in order (case-sensitive); each contributes its leftmost match.
# The second pattern keeps only the first digit of its number.
FLOOR_PATTERNS = [
    (r"[Ff]0*([0-9]+)[A-Z]", False),
    (r"[Ff]([0-9]{2,3})[A-Z]", True),
    (r"^[Ff]0*([0-9]+)", False),
    (r"[Ff]0*([0-9]+)", False),
    (r"[Ll]([0-9]+)", False),
    (r"([0-9]+)[Ff]", False),
    (r"[Ff]loor.*?([0-9]+)", False),
    (r"^([0-9]+)_", False),
]

# Security-level rules on the lower-cased name, first match wins; 5 when none matches.
SECURITY_RULES = [
    (r"server|data center|data room", 9),
    (r"security.*(camera|room|office)", 8),
    (r"telecom.*room|network.*room|comms?.*room", 7),
    (r"corner.*office|executive|admin", 6),
    (r"office(\s+|$)", 5),
    (r"gate.*\d+.*(entry|exit)", 4),
    (r"gate.*\d+", 4),
    (r"staircase|stairs|stairwell", 3),
    (r"elevator|lift", 3),
    (r"exit|egress", 4),
    (r"entry|entrance", 4),
    (r"emergency|fire", 6),
]
DEFAULT_SECURITY_LEVEL = 5

# Role patterns on the lower-cased name; a fire escape is also an exit.
ROLE_PATTERNS = {
    "is_entry": r"entry|entrance|in\b|gate.*entry",
    "is_exit": r"exit|egress|out\b|gate.*exit",
    "is_elevator": r"elevator|lift|elev",
    "is_stairwell": r"staircase|stairs|stairwell",
    "is_fire_escape": r"fire.*(exit|escape)|emergency.*exit",
}

# Display-name rewrites, first one occurring wins and replaces all its occurrences.
DISPLAY_REWRITES = [
    (r"[Ff]0*(\d+)([A-Z])", "Floor $1 Wing $2"),
    (r"gate\s*(\d+)", "Gate $1"),
    (r"server\s*(\d+)", "Server $1"),
    (r"staircase\s*([A-Z])", "Staircase $1"),
]
WING_PATTERN = r"[Ff]0*\d+[A-Z]"


def floor_candidates(name: Column) -> list[Column]:
    out = []
    for pattern, first_digit in FLOOR_PATTERNS:
        g = F.regexp_extract(name, pattern, 1)
        if first_digit:
            g = F.substring(g, 1, 1)
        v = F.when(F.length(g) > 0, g).try_cast("int")
        out.append(F.when((v >= 1) & (v <= 99), v))
    return out


def infer_floor(name: Column) -> tuple[Column, Column]:
    """(floor, floor_matched): the first pattern value within 1–99, else (1, false)."""
    found = F.coalesce(*floor_candidates(name))
    return F.coalesce(found, F.lit(1)), found.isNotNull()


def infer_security_level(name: Column) -> tuple[Column, Column]:
    low = F.lower(name)
    level = None
    for pattern, value in reversed(SECURITY_RULES):
        hit = low.rlike("(?U)" + pattern)
        level = F.when(hit, F.lit(value)) if level is None else F.when(hit, F.lit(value)).otherwise(level)
    return F.coalesce(level, F.lit(DEFAULT_SECURITY_LEVEL)), level.isNotNull()


def role_flags(name: Column) -> dict[str, Column]:
    low = F.lower(name)
    flags = {k: F.coalesce(low.rlike("(?U)" + p), F.lit(False)) for k, p in ROLE_PATTERNS.items()}
    flags["is_exit"] = flags["is_exit"] | flags["is_fire_escape"]
    return flags


def display_name(name: Column) -> Column:
    rewritten = None
    for pattern, repl in reversed(DISPLAY_REWRITES):
        step = F.regexp_replace(name, pattern, repl)
        rewritten = F.when(name.rlike(pattern), step) if rewritten is None else \
            F.when(name.rlike(pattern), step).otherwise(rewritten)
    rewritten = F.coalesce(rewritten, name)
    words = F.regexp_replace(F.regexp_replace(name, "[_-]", " "), "([A-Za-z])([0-9])", "$1 $2")
    words = F.regexp_replace(F.regexp_replace(words, r"(?U)\s+", " "), "^ | $", "")
    fallback = F.array_join(F.transform(F.split(words, " "), lambda w: F.concat(
        F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))), " ")
    return F.when(rewritten == name, fallback).otherwise(rewritten)
