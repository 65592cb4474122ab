"""Which event field an uploaded column holds, judged by its name and by its values.

Names are compared with the headers that people confirmed before, so every saved mapping improves
the suggestions and no word list has to be kept. Values are judged by the share of all cells that
have the form of a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeworks.functions import doors as D

UNUSED = "ignore"  # what a confirmed mapping calls a column without a field
EXACT_CONFIDENCE, PARTIAL_CONFIDENCE = 0.95, 0.7


def header_words(header: Column) -> Column:
    """Distinct lower-case words of a header; a capital after a small letter begins a new word."""
    apart = F.regexp_replace(header, r"(\p{Ll})(\p{Lu})", "$1 $2")
    return F.array_distinct(F.regexp_extract_all(F.lower(apart), F.lit(r"[\p{L}\p{N}]+"), 0))


def header_trigrams(header: Column) -> Column:
    """Distinct runs of three characters of a header without its separators, which also match joined words."""
    bare = F.concat(F.lit("^"), F.regexp_replace(F.lower(header), r"[^\p{L}\p{N}]", ""), F.lit("$"))
    runs = F.transform(F.sequence(F.lit(1), F.length(bare) - 2), lambda i: F.substring(bare, i, F.lit(3)))
    return F.array_distinct(F.when(F.length(bare) > 2, runs).otherwise(F.array().cast("array<string>")))


PARTS = {"words": header_words, "trigrams": header_trigrams}


def confirmed_headers(history: DataFrame) -> DataFrame:
    """How often each header was confirmed as each field."""
    pairs = history.select(F.explode("mappings").alias("m")).select("m.header", "m.field")
    return pairs.where("header IS NOT NULL AND field IS NOT NULL").groupBy("header", "field").agg(F.count("*").alias("saves"))


def score_headers(headers: DataFrame, history: DataFrame, parts: str = "words", least: float = 0.3) -> DataFrame:
    """The field whose confirmed headers share most parts with each header.

    A part votes for the fields under which it was confirmed, by their shares; the score is the mean vote
    over the header's parts, 0 for unknown ones. Below `least`, and for columns that are best left unused,
    field is null and confidence 0. Ties go to the field first in the alphabet.
    """
    split = PARTS[parts]
    seen = confirmed_headers(history).select("field", "saves", F.explode(split(F.col("header"))).alias("part")) \
        .groupBy("part", "field").agg(F.sum("saves").alias("saves"))
    votes = seen.join(seen.groupBy("part").agg(F.sum("saves").alias("all")), "part").select("part", "field", (F.col("saves") / F.col("all")).alias("vote"))
    names = headers.select("header").distinct().withColumn("parts", split(F.col("header")))
    scores = names.select("header", F.size("parts").alias("n"), F.explode("parts").alias("part")).join(votes, "part") \
        .groupBy("header", "field").agg(F.round(F.sum("vote") / F.first("n"), 6).alias("score"))
    best = scores.groupBy("header").agg(F.min_by(F.struct("field", "score"), F.struct(-F.col("score"), F.col("field"))).alias("best")) \
        .where((F.col("best.score") >= least) & (F.col("best.field") != UNUSED))
    return headers.select("upload_id", "ordinal", "header").join(best, "header", "left") \
        .select("upload_id", "ordinal", "header", F.col("best.field").alias("field"), F.coalesce("best.score", F.lit(0.0)).alias("confidence"))


def suggest_by_name(headers: DataFrame, history: DataFrame) -> DataFrame:
    """Field per header: as the same name was mostly confirmed (0.95), else by shared words (0.7), else none (0)."""
    def name(header: str) -> Column:
        return F.array_join(header_words(F.col(header)), " ")

    same = confirmed_headers(history).groupBy(name("header").alias("name"), "field").agg(F.sum("saves").alias("saves")) \
        .groupBy("name").agg(F.min_by("field", F.struct(-F.col("saves"), F.col("field"))).alias("known"))
    found = score_headers(headers, history).withColumn("name", name("header")).join(same.where("name <> ''"), "name", "left")
    field = F.when(F.col("known").isNull(), F.col("field")).when(F.col("known") != UNUSED, F.col("known"))
    return found.select("upload_id", "ordinal", "header", field.alias("field"),
                        F.when(field.isNull(), 0.0).when(F.col("known").isNotNull(), EXACT_CONFIDENCE).otherwise(PARTIAL_CONFIDENCE).alias("confidence"))


def value_forms(value: Column) -> dict[str, Column]:
    """Whether a cell has the form of each field."""
    door = F.greatest(D.infer_security_level(F.regexp_replace(value, "_", " "))[1], *D.role_flags(value).values())
    return {
        "timestamp": value.rlike(r"^\d{1,4}[-/.]?\d{1,2}[-/.]?\d{1,4}[T ]+\d{1,2}:?\d{2}"),
        "access_result": F.lower(value).rlike(r"^(access )?(granted|denied|success|error|failed|timeout)$"),
        "person_id": value.rlike(r"^[A-Z]{2,4}\d{6,}$"),
        "token_id": value.rlike(r"^([A-Z]\d{6,}|[A-Z]+(-\d+)+)$"),
        "door_id": door & value.rlike(r"[_ ]"),
    }


def suggest_by_values(rows: DataFrame, headers: DataFrame, least: float = 0.5) -> DataFrame:
    """Field whose form most of a column's filled cells have; the confidence is 0.9 times their share.

    Columns without filled cells, or where no form reaches `least`, get no field and confidence 0.
    """
    cells = rows.select("upload_id", F.explode("cells").alias("header", "value")).where(F.trim("value") != "")
    forms = value_forms(F.trim("value"))
    shares = cells.groupBy("upload_id", "header").agg(*[F.avg(form.cast("int")).alias(field) for field, form in forms.items()])
    ranked = F.array_max(F.array(*[F.struct(F.col(field).alias("share"), F.lit(field).alias("field")) for field in forms]))
    best = shares.select("upload_id", "header", ranked.alias("best")).where(F.col("best.share") >= least)
    return headers.select("upload_id", "ordinal", "header").join(best, ["upload_id", "header"], "left") \
        .select("upload_id", "ordinal", "header", F.col("best.field").alias("field"),
                F.coalesce(F.round(0.9 * F.col("best.share"), 6), F.lit(0.0)).alias("confidence"))
