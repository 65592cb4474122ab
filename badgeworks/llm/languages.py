"""Predict the language of texts by parsing them into phrases that a language's texts already hold.

A suffix automaton of labelled text accepts every passage of that text, so following it from a phrase's
first letter gives the longest match. A text is cut into such phrases, one language at a time. The
more of a language it holds, the longer the matches and the fewer the phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeworks.llm import words as W

#: For each language, at most so many labelled texts are drawn, and so many of their bytes learnt.
LEARNT_TEXTS, LEARNT_BYTES = 200, 50_000
#: Texts are parsed in stretches of this many bytes, all stretches of a batch side by side.
STRETCH = 512
UNKNOWN = "und"

# Letters keep their byte, and other ASCII counts as a gap between words.
GAP = 32
LETTER = np.full(256, GAP, np.uint8)
LETTER[97:123] = np.arange(97, 123)
LETTER[128:] = np.arange(128, 256)


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters of all texts with one gap between words, and where each text begins."""
    data, offsets = W.text_bytes(pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string())))
    data = LETTER[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != GAP) | (data[:-1] != GAP)
    return data[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]


def suffix_automaton(text: bytes) -> np.ndarray:
    """The arcs (state, byte, next state) of the smallest automaton that accepts every passage of `text`.

    State 0 is the beginning. Its size is at most twice the text's, with three arcs for each byte.
    """
    arcs, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(arcs)
        arcs.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and letter not in arcs[at]:
            arcs[at][letter] = new
            at = link[at]
        if at < 0:
            continue
        known = arcs[at][letter]
        if length[known] > length[at] + 1:
            # Longer passages also end in this state, so the shorter ones get a state of their own.
            own = len(arcs)
            arcs.append(arcs[known].copy())
            link.append(link[known])
            length.append(length[at] + 1)
            link[known] = own
            while at >= 0 and arcs[at].get(letter) == known:
                arcs[at][letter] = own
                at = link[at]
            known = own
        link[new] = known
    return np.array([(state, letter, to) for state, out in enumerate(arcs) for letter, to in out.items()], np.int32).reshape(-1, 3)


class Parser:
    """The automata of all languages in one table, indexed by state and byte.

    An entry is the next state, or, where a phrase ends, the complement of the state that the next phrase
    reaches with this byte.
    """

    def __init__(self, automata: list[tuple[str, int, bytes]]):
        arcs = [np.frombuffer(a, np.int32).reshape(-1, 3) for _, _, a in automata]
        self.names = [name for name, _, _ in automata]
        #: Bits that naming a place in the learnt text takes, by which phrases are weighed.
        self.bits = np.log2([size + 2 for _, size, _ in automata])
        used = np.unique(np.concatenate([a[:, 1] for a in arcs]))
        self.width = len(used) + 1
        self.code = np.full(256, len(used), np.int64)
        self.code[used] = np.arange(len(used))
        tables, self.begin = [], np.zeros(len(arcs), np.int64)
        for i, own in enumerate(arcs):
            self.begin[i] = sum(map(len, tables))
            # The last state follows a byte that the language lacks, which is a phrase of its own.
            odd = own[:, 2].max(initial=0) + 1
            table = np.full((odd + 1, self.width), -1, np.int64)
            table[own[:, 0], self.code[own[:, 1]]] = own[:, 2]
            again = np.where(table[0] >= 0, table[0], odd)
            table[0] = again
            tables.append(np.where(table >= 0, (table + self.begin[i]) * self.width, ~((again + self.begin[i]) * self.width)).astype(np.int32))
        self.table = np.concatenate(tables).ravel()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How many phrases each text takes in each language; every stretch of a text begins a new phrase."""
        code, size = self.code[data], np.diff(offsets)
        pieces = -(-size // STRETCH)
        text = np.repeat(np.arange(len(size)), pieces)
        place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = offsets[text] + place * STRETCH
        long = np.minimum(STRETCH, offsets[text + 1] - start)
        order = np.argsort(-long, kind="stable")
        start, live = start[order], np.searchsorted(-long[order], -np.arange(STRETCH), side="left")
        state = np.repeat((self.begin * self.width)[:, None], len(text), 1)
        ended = np.ones((len(self.names), len(text)), np.int64)
        for k, n in enumerate(live.tolist()):
            if not n:
                break
            to = self.table[state[:, :n] + code[start[:n] + k]]
            ended[:, :n] += to < 0
            state[:, :n] = to ^ (to >> 31)
        return np.stack([np.bincount(text[order], one, len(size)) for one in ended])


def learn_languages(labelled: DataFrame, texts: int = LEARNT_TEXTS, most: int = LEARNT_BYTES) -> list[tuple[str, int, bytes]]:
    """The automaton of each language in `labelled` (doc_id, text, lang): its name, learnt bytes and arcs.

    A language's texts are drawn by the hash of doc_id, and learnt until `most` bytes are reached. Each
    language takes at most 36 bytes for every learnt one.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = usable.groupBy("lang").agg(F.count("*").alias("all"))
    # Twice the number wanted passes the draw by hash, so that the exact limit sorts few texts.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = usable.join(F.broadcast(counts), "lang").where(draw * F.col("all") <= 2 * texts + 20)
    first = Window.partitionBy("lang").orderBy(draw, F.xxhash64("text"))
    sample = drawn.withColumn("place", F.row_number().over(first)).where(F.col("place") <= texts).select("lang", "place", "text")

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by("place").combine_chunks()
        data, offsets = letters(group.column("text").chunk(0))
        parts, size = [], 0
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            parts.append(data[a:min(b, a + most - size)].tobytes())
            size += len(parts[-1])
            if size >= most:
                break
        # A byte that no text has keeps passages from running over two texts.
        arcs = suffix_automaton(b"\0".join(parts))
        return pa.table({"lang": group.column("lang")[:1], "size": [size], "arcs": pa.array([arcs.tobytes()], pa.binary())})

    found = sample.groupBy("lang").applyInArrow(learn, "lang string, size long, arcs binary")
    return sorted((r["lang"], r["size"], bytes(r["arcs"])) for r in found.collect() if r["size"])


def predict_languages(documents: DataFrame, may_learn: Column, texts: int = LEARNT_TEXTS, most: int = LEARNT_BYTES) -> DataFrame:
    """The language of each whole text: doc_id, lang_pred, score (0 to 1) and bits (a letter, in that language).

    Learns from documents with a language for which `may_learn`, an expression over doc_id, holds; only the
    text enters a prediction. The score is by how much the best language beats the next. Ties go to
    the name first in the alphabet, with score 0. Null texts and texts without a letter are `und` with score 0,
    as is every text if nothing could be learnt. Repeated rows give repeated results, and columns
    other than doc_id, text and lang are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    automata = learn_languages(docs.where(may_learn), texts, most)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(automata)
        for part in W.slices(batches):
            data, offsets = letters(part.column("text"))
            cost = parser.phrases(data, offsets) * parser.bits[:, None] / np.maximum(1, np.diff(offsets))
            best, order = cost.argmin(0), np.sort(cost, 0)
            lead = 1 - order[0] / np.maximum(order[1], 1e-9) if len(order) > 1 else np.ones(part.num_rows)
            known = part.column("lettered").to_numpy(zero_copy_only=False)
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "lang_pred": pa.array([parser.names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())], pa.string()),
                                   "score": np.where(known, lead, 0.0), "bits": np.where(known, order[0], 0.0)})

    if not automata:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(predict, "doc_id long, lang_pred string, score double, bits double")
