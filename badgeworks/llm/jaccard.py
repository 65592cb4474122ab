"""Link documents whose word n-gram sets overlap, by blocked products of document and n-gram rows.

Three steps keep the work in proportion to the documents that have near copies:

1. Columns: n-grams are dealt to blocks by hash. A block counts which of a document's n-grams any
   other document has. Two sets with similarity s share at least s of either, so a document with
   fewer shared n-grams can link with none and is discarded.
2. Rows: equal sets become one row. The remaining rows meet in blocks when min-hashes of their sets
   agree in one of BANDS groups; a pair at similarity 0.8 misses all of them with probability 1e-9.
3. Products: overlap counts of a block's rows, first with one pivot row, then between tiles of the rows
   that the pivot does not link. Pairs below the overlap that their sizes ask for are discarded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeworks.llm import words as W
from badgeworks.llm.graph import components, stored
from badgeworks.llm.sums import PARTIAL, batch_key, totals

BAND_ROWS = 5
BANDS = 52
TILE = 1024
MIXERS = W.mix(np.arange(1000, 1000 + BANDS * BAND_ROWS)) | np.uint64(1)


def shared_counts(documents: DataFrame, words: int) -> DataFrame:
    """How many of each document's n-grams other documents have too: rows (doc_id, shared), none for 0.

    The sets travel as 32-bit remainders in one binary per batch and block. A remainder that two
    n-grams of a block have in common can only add to the count, so no document is discarded wrongly.
    """
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(W.slices(batches)):
            sets = W.shingles(W.split(part.column("text")), words)
            size = np.fromiter(map(len, sets), np.int64, len(sets))
            if not size.sum():
                continue
            grams = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), size)
            block = ((grams >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1))
            grams, owner = grams[order].astype(np.uint32), owner[order]
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            out = []
            for b in range(blocks):
                at = slice(ends[b], ends[b + 1])
                if at.start < at.stop:
                    here, counts = np.unique(owner[at], return_counts=True)
                    out.append((b, batch_key(number), ids[here].tobytes(), counts.astype(np.uint32).tobytes(), grams[at].tobytes()))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                                  ["block", "batch", "ids", "counts", "grams"])

    def count(table: pa.Table) -> pa.Table:
        ids, counts, grams = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                              for c, t in (("ids", np.int64), ("counts", np.uint32), ("grams", np.uint32)))
        begin = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))[:-1]
        order = np.argsort(grams)
        ordered = grams[order]
        twice = np.zeros(len(grams), bool)
        same = ordered[1:] == ordered[:-1]
        twice[1:] |= same
        twice[:-1] |= same
        shared = np.empty(len(grams), np.int64)
        shared[order] = twice
        total = np.add.reduceat(shared, begin).astype(np.float64)
        out, at = [], 0
        for batch, own in zip(table.column("batch").to_pylist(), table.column("ids")):
            here = slice(at, at + len(own.as_buffer()) // 8)
            some, at = total[here] > 0, here.stop
            out.append((batch, ids[here][some].tobytes(), total[here][some].tobytes()))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary()))], ["batch", "ids", "sums"])

    parts = documents.mapInArrow(deal, "block int, batch long, ids binary, counts binary, grams binary") \
        .groupBy("block").applyInArrow(count, PARTIAL)
    return totals(parts, ["shared"]).groupBy("doc_id").agg(F.max("shared").cast("long").alias("shared"))


def gram_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """n_grams and digest of every document's set, and `named`; the set and its band keys where `shared` allows a link."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches):
            sets = W.shingles(W.split(part.column("text")), words)
            shared = part.column("shared").to_numpy(zero_copy_only=False)
            digests, kept, bands = [], [], []
            for grams, others in zip(sets, shared.tolist()):
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                if len(grams) and 100 * others >= percent * len(grams):
                    kept.append(grams.tobytes())
                    bands.append(_bands(grams))
                else:
                    kept.append(None)
                    bands.append(None)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "named": part.column("named"), "n_grams": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array(digests, pa.binary()), "grams": pa.array(kept, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return documents.mapInArrow(describe, "doc_id long, named boolean, n_grams long, digest binary, grams binary, bands array<long>")


def _bands(grams: np.ndarray) -> np.ndarray:
    """One key for each group of min-hashes."""
    least = np.full(len(MIXERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 512):
        least = np.minimum(least, (grams[at:at + 512, None] * MIXERS).min(axis=0))
    groups = least.reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = W.mix(key * W.STEP + groups[:, i])
    return key.view(np.int64)


def linked(overlap: np.ndarray, size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether the overlap is `percent` of the union or more."""
    return 100 * overlap >= percent * (size + other - overlap)


def pivot_links(rows: DataFrame, percent: int) -> DataFrame:
    """Compare every row (id, block, grams) with its block's pivot: adds `near`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, last, pivot = [], None, None
            for own, other in zip(batch.column("grams"), batch.column("pivot_grams")):
                own, other = np.frombuffer(own.as_buffer(), np.uint64), other.as_buffer()
                if last is None or not other.equals(last):
                    last, pivot = other, np.frombuffer(other, np.uint64)
                near.append(bool(linked(len(np.intersect1d(own, pivot, assume_unique=True)), len(own), len(pivot), percent)))
            yield pa.record_batch({"id": batch.column("id"), "block": batch.column("block"), "pivot": batch.column("pivot"),
                                   "near": pa.array(near, pa.bool_())})

    return rows.select("id", "block", "pivot", "grams", "pivot_grams") \
        .mapInArrow(compare, "id long, block long, pivot long, near boolean")


def tile_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the rows of a tile that the pivot left open and the rows of another tile.

    The product runs over the n-grams that both sides have. Of the links found, those that join
    what is already joined are left out.
    """

    def product(table: pa.Table) -> pa.Table:
        side = table.column("open").to_numpy()
        ids = table.column("id").to_numpy()
        grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]
        size = np.fromiter(map(len, grams), np.int64, len(grams))
        found_a, found_b = [], []
        left, right = np.flatnonzero(side), np.flatnonzero(~side)
        if len(left) and len(right):
            pool = np.unique(np.concatenate([grams[i] for i in left]))
            flat = np.concatenate([grams[i] for i in right])
            owner = np.repeat(np.arange(len(right)), size[right])
            at = np.minimum(np.searchsorted(pool, flat), len(pool) - 1)
            here = pool[at] == flat
            at, owner = at[here], owner[here]
            order = np.argsort(at, kind="stable")
            owner, first = owner[order], np.searchsorted(at[order], np.arange(len(pool) + 1))
            group = np.arange(len(ids))

            def root(i: int) -> int:
                while group[i] != i:
                    group[i] = group[group[i]]
                    i = group[i]
                return i

            for i in left.tolist():
                column = np.searchsorted(pool, grams[i])
                begin, count = first[column], first[column + 1] - first[column]
                entries = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
                overlap = np.bincount(owner[entries], minlength=len(right))
                for j in right[np.flatnonzero(linked(overlap, size[i], size[right], percent))].tolist():
                    a, b = root(i), root(j)
                    if ids[i] != ids[j] and a != b:
                        group[a] = b
                        found_a.append(ids[i])
                        found_b.append(ids[j])
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return rows.groupBy("block", "tile", "other").applyInArrow(product, "a long, b long")


def link_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links join, where a link is an n-gram set overlap of `percent` of the union.

    Words are lower-cased (A-Z). A document's set holds its runs of `words` words; with fewer words, the
    whole text is its only run. Returns doc_id, n_shingles (set size) and component_id (the smallest
    doc_id reachable by links, itself included). Null texts and texts without words link with nothing.
    Rows that share a doc_id are compared each on its own and share a component. Rows without a doc_id
    take part under a large number made from their text, which is the component_id where no row of the
    group has a doc_id. Columns other than doc_id and text are ignored.
    """
    own, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    stand_in = F.lit((1 << 63) - 1) - F.shiftrightunsigned(F.xxhash64(text), 4)
    docs = documents.select(F.coalesce(own, stand_in).alias("doc_id"), text.alias("text"), own.isNotNull().alias("named"))
    sets = stored(gram_sets(docs.join(shared_counts(docs, words), "doc_id", "left").select("doc_id", "text", "named", F.coalesce("shared", F.lit(0)).alias("shared")),
                            words, percent), "sets")
    classes = sets.where("n_grams > 0").groupBy("digest").agg(F.min("doc_id").alias("id"))
    able = sets.where("grams IS NOT NULL")
    firsts = able.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    rows = stored(able.join(firsts, ["digest", "doc_id"], "left_semi").dropDuplicates(["digest"])
                  .select(F.col("doc_id").alias("id"), "grams", "bands"), "rows")

    keys = rows.select("id", F.explode("bands").alias("key"))
    meeting = keys.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("met")).where("met > 1")
    met = stored(keys.join(meeting, "key").select("id", "least", "met"), "met")
    blocks = components(met.select(F.col("id").alias("a"), F.col("least").alias("b")))
    blocks = blocks.select("id", F.col("component").alias("block")).union(blocks.select(F.col("component").alias("id"), F.col("component").alias("block")).distinct())
    central = met.groupBy("id").agg(F.sum("met").alias("met"))
    placed = stored(rows.join(blocks, "id").join(central, "id").select("id", "block", "grams", "met"), "placed")
    pivots = placed.groupBy("block").agg(F.max_by("id", F.struct("met", "id")).alias("pivot"))
    pivot_rows = pivots.join(placed.select(F.col("id").alias("pivot"), F.col("grams").alias("pivot_grams")), "pivot")
    stars = stored(pivot_links(placed.join(pivot_rows, "block"), percent), "stars")

    # Rows that the pivot links are joined already; only the others meet all rows of their block.
    tiles = stars.groupBy("block").agg(F.count("*").alias("n"), F.sum((~F.col("near")).cast("int")).alias("open")).where("open > 0") \
        .select("block", F.ceil(F.col("n") / TILE).alias("tiles"), F.ceil(F.col("open") / TILE).alias("open_tiles"))
    dealt = stars.join(tiles, "block").join(placed.select("id", "grams"), "id") \
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")))
    asking = dealt.where("NOT near").select(
        "id", "grams", "block", F.pmod(F.xxhash64("id"), F.col("open_tiles")).alias("tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"), F.lit(True).alias("open"))
    asked = dealt.select("id", "grams", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("open_tiles") - 1)).alias("tile"),
                         F.col("own").alias("other"), F.lit(False).alias("open"))
    links = stars.where("near").select(F.col("id").alias("a"), F.col("pivot").alias("b")) \
        .union(tile_links(asking.union(asked), percent))
    joined = components(links).withColumnRenamed("component", "reached")
    smallest = classes.join(joined, "id", "left").select("digest", F.coalesce("reached", "id").alias("component"))
    return sets.select("doc_id", "named", F.col("n_grams").alias("n_shingles"), F.when(F.col("n_grams") > 0, F.col("digest")).alias("digest")) \
        .join(smallest, "digest", "left").select(F.when(F.col("named"), F.col("doc_id")).alias("doc_id"), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
