"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight that moves in a straight line from the start of training to its end. The
integral of that line is the source's demand up to a time; inverting it gives the time at which
each of the source's words is due, and sorting by that time gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.llm.graph import free_name, numbered
from badgeworks.llm.ranks import ranked

WORD_GAP = r"[\x20\x09-\x0D]+"
GAPS = " \t\n\x0b\x0c\r"
WEIGHTS = (5.0, 2.0, 1.0)
DRIFT = (-0.5, 0.0, 0.5)
STREAM_PARTS = 1024


def word_count(text: Column) -> Column:
    """Number of words between spaces and line ends; null texts have none."""
    whole = F.btrim(text, F.lit(GAPS))
    return F.when(F.coalesce(F.length(whole), F.lit(0)) == 0, F.lit(0)).otherwise(F.size(F.split(whole, WORD_GAP))).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: source, place, source_size, target.

    Sources in code-point order (null last) get `weights` in turn, and share `share` times all words by
    weight. No target exceeds `most` times its source's size; what is over goes to the others by weight.
    With the sources ordered by how soon they fill up, the filled ones are a prefix, so running sums
    find it in one pass. There is one row per source.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = each.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    filled = ordered.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(most))
    soonest = Window.orderBy(F.col("room") / F.col("weight"), "place")
    everyone = Window.partitionBy()
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) * float(share) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = filled.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("room"))
    first_open = F.min(F.when(F.col("open"), F.struct(F.col("room") / F.col("weight"), "place", "level"))).over(everyone)
    return full.withColumn("first", first_open["level"]).select(
        "source", "place", "source_size",
        F.when(F.col("first").isNull(), F.col("room")).otherwise(F.least("room", F.col("first") * F.col("weight"))).alias("target"))


def due_time(done: Column, start: Column, end: Column) -> Column:
    """When a share `done` of a source's words is due, as its weight moves from `start` to `end`."""
    slope, area = end - start, (start + end) / 2
    curved = (F.sqrt(start * start + 2 * slope * area * done) - start) / slope
    return F.when(F.abs(slope) < 1e-9, done).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), curved)))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                drift: tuple[float, ...] = DRIFT, keys: tuple[str, ...] = ()) -> DataFrame:
    """How much of each document the mixture takes, and when.

    Returns doc_id, source, size (words), source_size, target, taken (words, repeats counted), ahead
    (words of the source that come first), change (of the source's weight over training) and position
    (0 to 1: when its first words are due; null if none are taken). A source is read in a fixed
    shuffled order, as often as its target needs; the document at which the target is reached is
    taken in part, so the words taken equal the target but for a fraction. `drift` says by how much of
    itself each weight changes over training, in the order of `weights`. A null text has no words; a
    null source is a source of its own. Rows that share an id are taken one by one, in an order set by their
    texts, so the input's order has no bearing on the result. The columns `keys` are kept; others than doc_id, text and source
    are ignored.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
                             F.xxhash64("text").alias("mark"), *keys) \
        .withColumn("draw", F.xxhash64("doc_id")).withColumn("part", F.pmod("draw", F.lit(STREAM_PARTS)))
    parts = keyed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("skipped"))
    targets = source_targets(parts.select("source", F.col("words").alias("size")), weights, share, most).withColumnRenamed("source", "named")
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "mark", *keys).rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(skipped, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))) \
        .join(targets, F.col("source").eqNullSafe(F.col("named"))) \
        .withColumn("ahead", F.col("ahead") + F.col("skipped"))
    goal = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), goal - rounds * F.col("source_size") - F.col("ahead")))
    change = F.element_at(F.array(*map(F.lit, map(float, drift))), (F.col("place") % len(drift) + 1).cast("int"))
    return placed.withColumn("taken", (F.col("size") * rounds + last).cast("long")).withColumn("change", change) \
        .select("doc_id", "source", "size", "source_size", "target", "taken", "ahead", "change",
                F.when(F.col("taken") > 0, due(F.col("ahead"))).alias("position"), *keys)


def due(ahead: Column) -> Column:
    """When the word after `ahead` others of its source is due."""
    return due_time(ahead / F.greatest(F.col("target"), F.lit(1.0)), 1 - F.col("change") / 2, 1 + F.col("change") / 2)


def training_order(mix: DataFrame) -> DataFrame:
    """The rows of `mix_sources` with `place`: where in the training order a document comes first.

    Places count from 1 over all copies of all documents, sorted by the time at which they are due. A document of
    which nothing is taken has none.
    """
    copies = F.sequence(F.lit(0), (F.ceil(F.col("taken") / F.greatest("size", F.lit(1))) - 1).cast("int"))
    each = mix.withColumn("copy", F.explode_outer(F.when(F.col("taken") > 0, copies))) \
        .withColumn("due", F.when(F.col("copy").isNotNull(), due(F.col("ahead") + F.col("copy") * F.col("source_size"))))
    order = [F.col("due").asc_nulls_last(), *(F.col(c).asc_nulls_last() for c in ("doc_id", "source", "copy"))]
    return ranked(each, order, "place").where(F.coalesce("copy", F.lit(0)) == 0) \
        .select(*mix.columns, F.when(F.col("copy").isNotNull(), F.col("place")).alias("place"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixture itself: documents in training order, each as often as it is taken.

    Where only part of a document is taken last, that copy ends after the words taken, with one space
    between words. Documents without words are left out. Ids may repeat or be null. Columns are those of
    `documents`.
    """
    rows, row = numbered(documents)
    part = free_name(rows, "_part")
    copies = F.explode(F.sequence(F.lit(0), (F.ceil(F.col("taken") / F.col("size")) - 1).cast("int")))
    plan = mix_sources(rows, keys=(row,), **options).where("taken > 0").withColumn("copy", copies).select(row, F.struct(
        due(F.col("ahead") + F.col("copy") * F.col("source_size")).alias("due"), F.col("doc_id").alias("doc_id"), F.col(row).alias("row"), "copy",
        (F.least("size", F.col("taken") - F.col("copy") * F.col("size"))).cast("int").alias("words"), "size").alias(part))
    cut = F.array_join(F.slice(F.split(F.btrim("text", F.lit(GAPS)), WORD_GAP), F.lit(1), F.col(part)["words"]), " ")
    return rows.join(plan, row) \
        .withColumn("text", F.when(F.col(part)["words"] < F.col(part)["size"], cut).otherwise(F.col("text"))) \
        .orderBy(*[F.col(part)[c] for c in ("due", "doc_id", "row", "copy")]).select(*documents.columns)
