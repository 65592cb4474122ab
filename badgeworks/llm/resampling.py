"""Draw the documents that look most like a target collection, with random noise in proportion to doubt.

Words and word pairs are hashed to buckets. How much more frequent a bucket is in the target than in the
documents gives its gain, and the mean gain of a document's features is its weight. Adding Gumbel noise
and keeping the highest scores draws without replacement by weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeworks.llm import words as W
from badgeworks.llm.graph import stored
from badgeworks.llm.ranks import ranked

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 7
#: How far, as a share of all documents, the first bracket reaches to either side of the sketched cutoff.
MARGIN = 0.005

# Words consist of digits, a to z and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

#: Bytes up to which all words of a batch are hashed together; the rest of longer ones follows one by one.
TOGETHER = 64


def crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32, by its reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = crc_table()


def extended(state: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 states, before their final inversion, after the bytes `data[start:start + size]` of each word."""
    order = np.argsort(-size, kind="stable")
    ordered, at, state = size[order], start[order], state[order]
    for k, n in enumerate(np.searchsorted(-ordered, -np.arange(TOGETHER), side="left").tolist()):
        state[:n] = CRC[(state[:n] ^ data[at[:n] + k]) & 255] ^ (state[:n] >> 8)
    for i in range(int(np.searchsorted(-ordered, -TOGETHER, side="left"))):
        rest = data[at[i] + TOGETHER:at[i] + ordered[i]].tobytes()
        state[i] = zlib.crc32(rest, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    back = np.empty_like(state)
    back[order] = state
    return back


def features(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, word pairs and their buckets: (bucket, text) of each feature, and each text's words."""
    data, offsets = W.text_bytes(column)
    data = W.LOWER[data]
    inside = WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = inside[inner]
    start = np.flatnonzero(begins)
    # A word ends before the next byte outside words, or where its text ends.
    stops = np.concatenate((np.flatnonzero(~inside), offsets[1:]))
    stops.sort()
    size = stops[np.searchsorted(stops, start, side="right")] - start if len(start) else start
    row = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(row))
    single = extended(np.full(len(start), 0xFFFFFFFF, np.uint32), data, start, size)
    first = np.flatnonzero(text[1:] == text[:-1])
    spaced = CRC[(single[first] ^ 32) & 255] ^ (single[first] >> 8)
    double = extended(spaced, data, start[first + 1], size[first + 1])
    return (~np.concatenate((single, double))) % np.uint32(buckets), np.concatenate((text, text[first])), np.diff(row)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in W.slices(batches):
            total += np.bincount(features(part.column("text"), buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": found, "n": total[found]})

    sums = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for r in sums.collect():  # one row for each bucket at most
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its share in `target` over that in `documents`, rounded down."""
    own, wanted = bucket_counts(documents, buckets).tolist(), bucket_counts(target, buckets).tolist()
    sums = sum(own) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * sums[0] / ((s + 1) * sums[1]))) for s, t in zip(own, wanted)], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise fixed by the seed and the id, times 1000 and rounded down; a null id counts as no text."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def drawing_order() -> list[Column]:
    """Highest score first, then the smaller id, null last; rows that are alike in both by their number."""
    return [-F.col("score"), F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0).cast("long")), F.col("_row")]


def last_drawn(scored: DataFrame, wanted: int, everyone: int, margin: float = MARGIN) -> Column:
    """The place in the drawing order of the last of the `wanted` documents that come first in it.

    A quantile sketch gives a bracket of scores around it. Exact counts above and inside show whether it lies
    there; if not, the bracket is widened. Only the bracket is sorted.
    """
    while True:
        edges = [min(1.0, max(0.0, 1 - wanted / everyone + d)) for d in (-margin, margin)]
        low, high = scored.agg(F.percentile_approx("score", edges, 10_000)).first()[0]
        above = (F.col("score") > high) if edges[1] < 1 else F.lit(False)
        inside = ~above & ((F.col("score") >= low) if edges[0] > 0 else F.lit(True))
        before, within = scored.agg(F.count_if(above), F.count_if(inside)).first()
        if before < wanted <= before + within:
            places = scored.where(inside).select(*[c.alias(f"k{i}") for i, c in enumerate(drawing_order())])
            last = ranked(places, [F.col(c) for c in places.columns]).where(F.col("rank") == wanted - before).first()
            return F.struct(*[F.lit(v).cast(kind) for v, (_, kind) in zip(last, places.dtypes)])
        margin *= 4


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document's weight and score, and the place of the drawn ones.

    Draws `percent` of the documents with `least_words` words or more, those with the highest scores, ties to
    smaller ids. Returns doc_id, n_features, weight (mean gain, rounded down), score and rank (from 1; null if
    not drawn). Null and empty texts have no features, weight 0 and are never drawn. Repeated rows are
    drawn each for itself; null ids come last in ties. Both tables may be empty. Columns other than doc_id
    and text are ignored.
    """
    gains = bucket_gains(documents, target, buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches):
            bucket, text, words = features(part.column("text"), buckets)
            n = np.bincount(text, minlength=part.num_rows)
            # Sums of whole numbers in doubles are exact far beyond any text's size.
            total = np.bincount(text, gains[bucket], part.num_rows).astype(np.int64)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": words.astype(np.int64), "n_features": n.astype(np.int64),
                                   "weight": total // np.maximum(1, n)})

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weighed = docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
                    .withColumn("_row", F.monotonically_increasing_id()), "scored")
    long_enough = scored.where(F.col("n_words") >= least_words)
    everyone = long_enough.count()
    wanted = percent * everyone // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & (F.struct(*drawing_order()) <= last_drawn(long_enough, wanted, everyone))
    return ranked(scored.where(drawn), drawing_order()).select(*columns, "rank") \
        .union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
