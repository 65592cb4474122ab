"""How far the sources of a language differ in the words that they use.

A first pass over the texts finds the terms that enough documents of a language hold. They are sorted and
built into transducers of BLOCK terms each. A second pass streams the texts through these, which
count by ordinal; ordinals also break ties, and are spelt out only for the terms that are returned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.llm import words as W
from badgeworks.llm.graph import stored
from badgeworks.llm.transducer import ARC, Transducer, build

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms in one transducer.
BLOCK = 16_384
#: A task passes on what it has counted once it holds this many different terms and sources.
HELD = 1_500_000
#: Shares are whole numbers of this part.
PARTS = 1_000_000_000

# Terms consist of a to z and everything beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True


def terms(column: pa.Array) -> W.Words:
    """The terms of every text, with A-Z in lower case."""
    data, offsets = W.text_bytes(column)
    data = W.LOWER[data]
    inside = LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = inside[inner]
    return W.marked(data, offsets, begins, inside)


class Tally:
    """Counts by group and term over several batches."""

    def __init__(self):
        self.spelt: dict[int, bytes] = {}
        self.groups: dict[tuple, int] = {}
        self.counts: dict[int, list] = defaultdict(list)
        self.held = 0

    def add(self, found: W.Words, names: list[tuple], once: bool) -> None:
        """Count the terms of each text for the group in `names`; `once` counts each text only once."""
        if not len(found.hash):
            return
        hashes, first, code = np.unique(found.hash, return_index=True, return_inverse=True)
        raw = found.data.tobytes()
        for h, s, n in zip(hashes.tolist(), found.start[first].tolist(), found.size[first].tolist()):
            if h not in self.spelt:
                self.spelt[h] = raw[s:s + n]
        group = np.array([self.groups.setdefault(name, len(self.groups)) for name in names])
        text = np.repeat(np.arange(len(names)), np.diff(found.row))
        if once:
            pair = np.unique(text * len(hashes) + code)
            text, code = pair // len(hashes), pair % len(hashes)
        pair, n = np.unique(group[text] * len(hashes) + code, return_counts=True)
        of = pair // len(hashes)
        for g in np.unique(of).tolist():
            own = of == g
            self.counts[g].append((hashes[pair[own] % len(hashes)], n[own]))
        self.held += len(pair)

    def summed(self) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Each group with the hashes of its terms and their counts."""
        for name, g in self.groups.items():
            if self.counts[g]:
                hashes, place = np.unique(np.concatenate([h for h, _ in self.counts[g]]), return_inverse=True)
                yield name, hashes, np.bincount(place, np.concatenate([n for _, n in self.counts[g]])).astype(np.int64)


def tallies(batches: Iterator[pa.RecordBatch], by: list[str], once: bool) -> Iterator[Tally]:
    """Tallies of a task's texts by the columns `by`, each of HELD counts or a little more."""
    tally = Tally()
    for part in W.slices(batches):
        tally.add(terms(part.column("text")), list(zip(*[part.column(c).to_pylist() for c in by])), once)
        if tally.held > HELD:
            yield tally
            tally = Tally()
    yield tally


def kept_terms(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The terms that at least `least` documents of a language hold: rows (lang, term)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tally in tallies(batches, ["lang"], once=True):
            for (lang,), hashes, n in tally.summed():
                names = pa.array([tally.spelt[h] for h in hashes.tolist()], pa.binary()).cast(pa.string())
                yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()), "term": names, "documents": n})

    found = documents.select("lang", "text").mapInArrow(count, "lang string, term string, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("lang", "term")


def transducers(kept: DataFrame, block: int = BLOCK) -> DataFrame:
    """The kept terms in order, `block` to a transducer.

    Rows (lang, block, first_term, first, terms, arcs): `first` is the ordinal of first_term among the language's terms.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, waiting = None, []

        def done() -> pa.RecordBatch:
            return pa.record_batch({"lang": pa.array([lang], pa.string()), "first_term": pa.array([waiting[0]], pa.binary()),
                                    "terms": np.array([len(waiting)]), "arcs": pa.array([build(waiting).tobytes()], pa.binary())})

        for batch in batches:
            for name, term in zip(batch.column("lang").to_pylist(), batch.column("term").cast(pa.binary()).to_pylist()):
                if waiting and (name != lang or len(waiting) == block):
                    yield done()
                    waiting = []
                lang = name
                waiting.append(term)
        if waiting:
            yield done()

    ordered = kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    built = stored(ordered.mapInArrow(assemble, "lang string, first_term binary, terms long, arcs binary"), "transducers")
    before = Window.partitionBy("lang").orderBy("first_term")  # one row for BLOCK terms
    return built.withColumn("block", F.row_number().over(before) - 1) \
        .withColumn("first", F.coalesce(F.sum("terms").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))


def recounted(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each source uses each kept term: rows (lang, block, source, place in the block, n)."""
    borders: dict[str, list[bytes]] = defaultdict(list)
    # One term for each transducer says which of them a term has to pass.
    for r in vocabulary.select("lang", "first_term").orderBy("lang", "first_term").toLocalIterator():
        borders[r["lang"]].append(bytes(r["first_term"]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tally in tallies(batches, ["lang", "source"], once=False):
            streams = defaultdict(lambda: ([], [], [], []))
            for (lang, source), hashes, n in tally.summed():
                if lang not in borders:
                    continue
                names = np.array([tally.spelt[h] for h in hashes.tolist()], object)
                order = np.argsort(names, kind="stable")
                names, n = names[order], n[order]
                cuts = [*np.searchsorted(names, np.array(borders[lang], object)).tolist(), len(names)]
                for block, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        sources, text, sizes, counts = streams[lang, block]
                        sources.append(source)
                        text.append(b"\n".join(names[a:b]))
                        sizes.append(b - a)
                        counts.append(n[a:b].tobytes())
            for (lang, block), (sources, text, sizes, counts) in streams.items():
                yield pa.record_batch({"lang": pa.array([lang], pa.string()), "block": pa.array([block], pa.int32()),
                                       "sources": pa.array([sources], pa.list_(pa.string())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                                       "text": pa.array([b"\n".join(text)], pa.binary()), "counts": pa.array([b"".join(counts)], pa.binary())})

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_block, sums, transducer = None, {}, None

        def done() -> Iterator[pa.RecordBatch]:
            for source, total in sums.items():
                place = np.flatnonzero(total)
                yield pa.record_batch({"lang": pa.array([open_block[0]] * len(place), pa.string()), "block": pa.array([open_block[1]] * len(place), pa.int32()),
                                       "source": pa.array([source] * len(place), pa.string()), "place": place, "n": total[place]})

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if (row["lang"].as_py(), row["block"].as_py()) != open_block:
                    yield from done()
                    open_block, sums = (row["lang"].as_py(), row["block"].as_py()), {}
                    transducer = Transducer(np.frombuffer(row["arcs"].as_py(), ARC))
                data = np.frombuffer(row["text"].as_py(), np.uint8)
                ends = np.append(np.flatnonzero(data == 10), len(data))
                start = np.concatenate(([0], ends[:-1] + 1))
                place, n = transducer.ordinals(data, start, ends - start), np.frombuffer(row["counts"].as_py(), np.int64)
                at = 0
                for source, size in zip(row["sources"].as_py(), row["sizes"].as_py()):
                    held = place[at:at + size] >= 0
                    total = sums.setdefault(source, np.zeros(row["terms"].as_py(), np.int64))
                    total[place[at:at + size][held]] += n[at:at + size][held]
                    at += size
        yield from done()

    streams = documents.select("lang", "source", "text").mapInArrow(
        deal, "lang string, block int, sources array<string>, sizes array<long>, text binary, counts binary")
    # Rows of a block meet one after the other; if they are many, the join splits them over several tasks.
    joined = streams.join(vocabulary.select("lang", "block", "terms", "arcs").hint("merge"), ["lang", "block"])
    parts = joined.mapInArrow(recount, "lang string, block int, source string, place long, n long")
    return parts.groupBy("lang", "block", "source", "place").agg(F.sum("n").alias("n"))


def share(count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """1 + floor(PARTS * count / size), exact for counts up to 10^14 although the product may exceed 64 bits."""
    high = count * 31_250
    return 1 + high // size * 32_000 + high % size * 32_000 // size


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, block: int = BLOCK) -> DataFrame:
    """How each source of a language differs from its other sources, and by which terms.

    Rows (lang, source, part, item, value, rank). In part `pair`, item is another source and value how far the
    two differ over all kept terms. In part `term`, item is a term that the source uses more than the
    whole language does, and value by how much; the `top` terms are returned. Ranks go by value, ties by
    item in byte order. Null texts, languages and sources count as ''. Every source of a language
    appears, also without terms; repeated rows count each for itself, and other columns are ignored.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vocabulary = transducers(kept_terms(docs, least), block)
    counts = stored(recounted(docs, vocabulary), "term-counts")
    sizes = vocabulary.groupBy("lang").agg(F.sum("terms").alias("all_terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = stored(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, ["size"]), "sources")
    # Each block also gets one row for every source, so that terms which a source lacks are compared too.
    everyone = vocabulary.select("lang", "block", "terms").join(sizes, "lang").join(sources, "lang") \
        .select("lang", "block", "source", F.col("terms").alias("place"), F.col("size").alias("n"), "all_terms")
    together = counts.withColumn("all_terms", F.lit(None).cast("long")).unionByName(everyone)

    def compare(group: pa.Table) -> pa.Table:
        head = pc.is_valid(group.column("all_terms"))
        heads, rows = group.filter(head).sort_by("source"), group.filter(pc.invert(head))
        names = heads.column("source").to_pylist()
        n_terms, all_terms = heads.column("place")[0].as_py(), heads.column("all_terms")[0].as_py()
        size = heads.column("n").to_numpy()
        count = np.zeros((len(names), n_terms), np.int64)
        of = pc.index_in(rows.column("source"), value_set=heads.column("source").combine_chunks())
        count[of.to_numpy(), rows.column("place").to_numpy()] = rows.column("n").to_numpy()
        p = share(count + 2, (size + 2 * all_terms)[:, None])
        q = share(count.sum(0) + 2, int(size.sum()) + 2 * all_terms)
        out = {"source": [], "other": [], "place": [], "value": []}
        for i, name in enumerate(names):
            apart = sum(difference(p[i, a:a + 256], p[:, a:a + 256]).sum(1) for a in range(0, n_terms, 256))
            value = difference(p[i], q)
            more = np.flatnonzero((count[i] > 0) & (p[i] > q))
            more = more[np.argsort(-value[more], kind="stable")][:top]
            out["source"] += [name] * (len(names) + len(more))
            out["other"] += names + [None] * len(more)
            out["place"] += [None] * len(names) + more.tolist()
            out["value"] += apart.tolist() + value[more].tolist()
        lang, number = group.column("lang")[0].as_py(), group.column("block")[0].as_py()
        return pa.table({"lang": pa.array([lang] * len(out["value"]), pa.string()), "block": pa.array([number] * len(out["value"]), pa.int32()),
                         "source": pa.array(out["source"], pa.string()), "other": pa.array(out["other"], pa.string()),
                         "place": pa.array(out["place"], pa.int64()), "value": pa.array(out["value"], pa.int64())})

    found = stored(together.groupBy("lang", "block").applyInArrow(
        compare, "lang string, block int, source string, other string, place long, value long"), "differences")

    apart = found.where("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("other"))
    pairs = sources.select("lang", "source").join(others, "lang").where("source <> other") \
        .join(apart, ["lang", "source", "other"], "left").fillna(0, ["value"])
    by_name = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    by_ordinal = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "block", "place")
    chosen = found.where("place IS NOT NULL").withColumn("rank", F.row_number().over(by_ordinal)).where(F.col("rank") <= top)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [Transducer(np.frombuffer(a, ARC)).spell(p).decode() for a, p in zip(batch.column("arcs").to_pylist(), batch.column("place").to_pylist())]
            yield pa.record_batch([*map(batch.column, ("lang", "source")), pa.array(items, pa.string()), *map(batch.column, ("value", "rank"))],
                                  ["lang", "source", "item", "value", "rank"])

    spelt = chosen.join(vocabulary.select("lang", "block", "arcs"), ["lang", "block"]).select("lang", "source", "place", "value", "rank", "arcs") \
        .mapInArrow(spell, "lang string, source string, item string, value long, rank int")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(by_name).alias("rank")) \
        .union(spelt.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
