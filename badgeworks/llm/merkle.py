"""Document fingerprints: a Merkle tree over clauses, paragraphs and sections.

Equal roots mean equal texts. Where roots differ, shared branches measure how alike the texts are and
the first branch that differs locates the edit. Sections end at paragraphs chosen by their own
content, so an edit does not move the limits of later sections. Everything is column expressions and
one window, without Python code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROOT = 32
#: Ids are sorted in ranges of about this many rows, or of fewer.
RANGE_ROWS = 10_000


def _node(kind: str, content: Column) -> Column:
    """Digest of one node, 128 bits in hex. The kind keeps a leaf from passing for the branch above it."""
    return F.md5(F.concat(F.lit(kind), content))


def with_tree(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the Merkle tree of column `text`: `name` (root, hex), `name`_paragraphs and `name`_nodes (digests).

    A paragraph ends with its line, and a clause with a punctuation mark. A section ends after a
    paragraph whose digest is a multiple of 8. Null texts count as empty. Every node has 128 bits.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"(?<=\n)")
    clauses = F.transform(lines, lambda p: F.transform(F.split(p, r"(?<=[.,;:!?])"), lambda c: _node("clause ", c)))
    df = df.withColumn("_clauses", clauses)
    df = df.withColumn(f"{name}_paragraphs", F.transform("_clauses", lambda p: _node("paragraph ", F.array_join(p, ""))))
    paragraphs = F.col(f"{name}_paragraphs")
    count = F.size(paragraphs)
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.right(F.element_at(paragraphs, i), F.lit(1)).isin("0", "8") | (i == count))
    df = df.withColumn("_ends", ends)
    begins = F.concat(F.array(F.lit(0)), F.slice("_ends", F.lit(1), F.size("_ends") - 1))
    df = df.withColumn("_sections", F.zip_with(begins, "_ends", lambda a, b: _node("section ", F.array_join(F.slice(paragraphs, a + 1, b - a), ""))))
    root = _node("text ", F.array_join("_sections", ""))
    return df.withColumn(name, root).withColumn(
        f"{name}_nodes", F.array_distinct(F.concat(F.flatten("_clauses"), paragraphs, "_sections", F.array(F.col(name))))) \
        .drop("_clauses", "_ends", "_sections")


def likeness(one: str, other: str) -> Column:
    """Share of the nodes of two trees that both have: 1 for equal roots, less for any others."""
    shared = F.size(F.array_intersect(f"{one}_nodes", f"{other}_nodes"))
    return 2.0 * shared / (F.size(f"{one}_nodes") + F.size(f"{other}_nodes"))


def first_difference(one: str, other: str) -> Column:
    """Number, from 1, of the first paragraph in which two trees differ; null if none does."""
    place = F.array_position(F.zip_with(f"{one}_paragraphs", f"{other}_paragraphs", lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(place > 0, place)


def _longs(values: list[int]) -> Column:
    """An array of numbers as one short expression, which Spark turns into a constant before it runs."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")


def _range_of(ids: DataFrame, most: int) -> Column:
    """Which id range a doc_id lies in, as an expression; higher ids lie in higher ranges.

    Up to 1,024 limits part the ids into stretches of about equal row counts. Each stretch is cut evenly between its
    limits into as many ranges as its share of the rows needs at `most` rows a range, so ranges grow in number, not size.
    """
    parts = RANGE_ROOT * RANGE_ROOT
    found, rows, top = ids.select(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100_000), F.count(F.lit(1)), F.max("doc_id")).first()
    found = found or [0] * parts
    doc_id = F.coalesce(F.col("doc_id"), F.lit(found[0]))
    limits, coarse = _longs([*found, top or 0]), _longs(found[::RANGE_ROOT])
    before = (F.greatest(F.lit(1), F.size(F.filter(coarse, lambda x: x <= doc_id))) - 1) * RANGE_ROOT
    stretch = F.greatest(F.lit(1), before + F.size(F.filter(F.slice(limits, before + 1, F.lit(RANGE_ROOT)), lambda x: x <= doc_id)))
    cuts = -(-rows // (parts * most)) or 1
    low, high = (F.element_at(limits, i).cast("double") for i in (stretch, stretch + 1))
    cut = F.floor(cuts * (doc_id.cast("double") - low) / F.greatest(high - low, F.lit(1.0)))
    return stretch.cast("long") * cuts + F.greatest(F.lit(0), F.least(cut, F.lit(cuts - 1)))


def with_next_text(documents: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add `next_text`: the text of the row with the next lower doc_id; the lowest gets the highest's.

    Rows are sorted within ranges of ids. The first row of a range also goes, as a guest, to the end
    of the range above it, so no row has to look beyond its own range.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("range", _range_of(docs, range_rows))
    heads = docs.groupBy("range").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy(F.desc("range"))  # over the heads, one row for each range
    last = F.last("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    hosts = heads.select("head", F.coalesce(F.lag("range").over(order), last).alias("host"))
    visits = docs.join(F.broadcast(hosts), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    places = F.filter(F.array(F.struct(F.lit(False).alias("guest"), F.col("range").alias("in")),
                              F.struct(F.lit(True).alias("guest"), F.col("host").alias("in"))), lambda p: p["in"].isNotNull())
    placed = visits.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    following = Window.partitionBy("in").orderBy("guest", F.col("doc_id").desc_nulls_last())
    return placed.withColumn("next_text", F.lead("text").over(following)).where(~F.col("guest")).drop("guest", "in")


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    In the copy, the last floor(n / 2) of a text's n code points give way to the first as many (or all)
    of the next document's, in descending doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness of the trees, 0 to 1) and changed_paragraph
    (the first one that the edit changed; null if none). Null texts count as empty. Rows that share a
    doc_id follow each other in no stated order; columns other than doc_id and text are ignored.
    """
    texts = with_next_text(documents).withColumn("n_chars", F.length("text").cast("long")) \
        .withColumn("edited", F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.expr("left(next_text, int(length(text) div 2))")))
    trees = with_tree(with_tree(with_tree(texts, "text", "fingerprint"), "edited", "edited_fingerprint"), "next_text", "next_fingerprint")
    return trees.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
        first_difference("fingerprint", "edited_fingerprint").alias("changed_paragraph"))
