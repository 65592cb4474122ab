"""Pack documents into token windows together with related ones.

The work is split into shards of neighbouring rows. Each shard has an inverted index with BM25
weights. A window starts with a seed document; its best-scoring unused neighbours fill the rest, and
the last of them is cut where the window ends, its remainder staying in the pool. Word rarity comes
from counts over all documents.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeworks.llm import words as W

WINDOW = 2048
TERMS = 1 << 17
SHARD_TOKENS = 1 << 21
QUERY_TERMS = 32
NEIGHBOURS = 48
KEPT_WORDS = 1_200_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts, encoding each distinct word once.

    Only for vocabularies that drop white space and capitals and keep letters and punctuation apart, so
    that a text's ids are those of its stretches in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self.known: dict[bytes, bytes] = {}

    def encode(self, found: W.Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by `end_id`, and where each text's ids begin."""
        distinct, code = found.distinct()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known = self.known
        new = [w for w in distinct if w not in known]
        for at in range(0, len(new), 4096):
            some = new[at:at + 4096]
            for word, got in zip(some, self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                known[word] = array("I", got.ids).tobytes()
        each = [known[w] for w in distinct]
        pool = np.frombuffer(b"".join(each), np.uint32)
        size = np.fromiter(map(len, each), np.int64, len(each)) >> 2
        begin = np.cumsum(size) - size
        texts = len(found.row) - 1
        # The end id is one more word of each text.
        code = np.insert(code, found.row[1:], len(size))
        size, begin, pool = np.append(size, 1), np.append(begin, len(pool)), np.append(pool, np.uint32(end_id))
        length = size[code]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = pool[np.repeat(begin[code] - total[:-1], length) + np.arange(total[-1])]
        return ids.astype(np.uint32), total[found.row + np.arange(texts + 1)]


LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[list(b'!"#$%&()*+,-./:;=?@[]_{}')] = True


def stretches(column: pa.Array) -> W.Words:
    """Words of every text, cut also between Latin letters and punctuation, where tokens end in any case.

    The apostrophe and the signs of special tokens are no such limits. Capitals are folded, as the
    vocabulary has none, unless a special token, whose case matters, may be among them.
    """
    data, offsets = W.text_bytes(column)
    if b"<|" not in data.tobytes():
        data = W.LOWER[data]
    inside = ~W.SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (LETTER[data[1:]] & MARK[data[:-1]]) | (MARK[data[1:]] & LETTER[data[:-1]])
    starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts] = inside[starts]
    return W.marked(data, offsets, begins, inside)


@lru_cache(2)
def word_ids(path: str) -> WordIds:
    """The tokenizer of this worker, with the words that it has met."""
    return WordIds(path)


def term_rarity(documents: DataFrame) -> np.ndarray:
    """Inverse frequency of each of `TERMS` hashed words over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for part in W.slices(batches):
            total += np.bincount((stretches(part.column("text")).hash % np.uint64(TERMS)).astype(np.int64), minlength=TERMS)
        term = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(term), "uses": pa.array(total[term])})

    uses = np.zeros(TERMS)
    rows = documents.select("text").mapInArrow(count, "term long, uses long").groupBy("term").agg(F.sum("uses")).toPandas()  # TERMS rows at most
    uses[rows.iloc[:, 0].to_numpy(np.int64)] = rows.iloc[:, 1]
    return np.log1p(uses.sum() / (uses + 1)).astype(np.float32)


class Shard:
    """Documents of one shard: their ids, their terms and the index over them."""

    def __init__(self, rarity: np.ndarray, window: int):
        self.rarity, self.window = rarity, window
        self.names: list[np.ndarray] = []
        self.ids: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.terms: list[np.ndarray] = []
        self.term_counts: list[np.ndarray] = []

    def add(self, names: np.ndarray, found: W.Words, ids: np.ndarray, begin: np.ndarray) -> int:
        self.names.append(names)
        self.ids.append(ids)
        self.lengths.append(np.diff(begin))
        self.terms.append((found.hash % np.uint64(TERMS)).astype(np.int64))
        self.term_counts.append(np.diff(found.row))
        return sum(map(len, self.ids))

    def index(self) -> None:
        """BM25 postings by term, over (term, document) pairs."""
        count = np.concatenate(self.term_counts)
        n = len(count)
        owner = np.repeat(np.arange(n), count)
        pair, uses = np.unique(np.concatenate(self.terms) * n + owner, return_counts=True)
        term, self.posting = np.divmod(pair, n)
        norm = 1.2 * (0.25 + 0.75 * count / max(1.0, count.mean()))
        self.weight = self.rarity[term] * 2.2 * uses / (uses + norm[self.posting])
        self.first = np.searchsorted(term, np.arange(TERMS + 1))
        order = np.argsort(self.posting, kind="stable")
        self.own_terms, self.own = term[order], np.searchsorted(self.posting[order], np.arange(n + 1))

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Unused documents that share the seed's rarest terms, best first."""
        terms = self.own_terms[self.own[seed]:self.own[seed + 1]]
        terms = terms[self.first[terms + 1] - self.first[terms] > 1]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.rarity[terms], QUERY_TERMS)[:QUERY_TERMS]]
        if not len(terms):
            return terms
        spans = [slice(a, b) for a, b in zip(self.first[terms].tolist(), self.first[terms + 1].tolist())]
        score = np.bincount(np.concatenate([self.posting[s] for s in spans]),
                            np.concatenate([self.weight[s] for s in spans]), len(free)) * free
        best = np.flatnonzero(score)
        if len(best) > NEIGHBOURS:
            best = best[np.argpartition(-score[best], NEIGHBOURS)[:NEIGHBOURS]]
        return best[np.argsort(-score[best], kind="stable")]

    def pack(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces (document, start, length, sequence, offset) that cover every token once."""
        self.index()
        length = np.concatenate(self.lengths)
        left, free, window = length.copy(), np.ones(len(length), bool), self.window
        sequence, oldest = 0, 0
        for d in np.flatnonzero(length >= window).tolist():
            for start in range(0, int(length[d]) - window + 1, window):
                yield d, start, window, sequence, 0
                sequence += 1
            left[d] = length[d] % window
            free[d] = left[d] > 0
        while True:
            while oldest < len(free) and not free[oldest]:
                oldest += 1
            if oldest == len(free):
                return
            filled: list[tuple[int, int, int]] = []
            room = window

            def take(d: int, n: int) -> None:
                nonlocal room
                filled.append((d, int(length[d] - left[d]), n))
                left[d] -= n
                free[d] = left[d] > 0
                room -= n

            take(oldest, int(left[oldest]))
            near = self.neighbours(oldest, free).tolist()
            for d in near:
                if left[d] <= room:
                    take(d, int(left[d]))
            # What is left of the window takes the beginning of the next best one, or of the next in line.
            for d in (d for some in (near, islice(range(oldest, len(free)), None)) for d in some):
                if not room:
                    break
                if free[d]:
                    take(d, min(room, int(left[d])))
            if not room:
                offset = 0
                for d, start, n in filled:
                    yield d, start, n, sequence, offset
                    offset += n
                sequence += 1
            else:
                for piece in in_powers_of_two(filled):
                    yield *piece[:3], sequence + piece[3], piece[4]
                return


def in_powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut the last, short window into sequences whose lengths are powers of two, which need no padding."""
    total = sum(n for _, _, n in pieces)
    sizes = [1 << b for b in reversed(range(total.bit_length())) if total >> b & 1]
    sequence, offset = 0, 0
    for d, start, n in pieces:
        while n:
            part = min(n, sizes[sequence] - offset)
            yield d, start, part, sequence, offset
            start, n, offset = start + part, n - part, offset + part
            if offset == sizes[sequence]:
                sequence, offset = sequence + 1, 0


def pack_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1, order: tuple[str, ...] = ()) -> DataFrame:
    """Lay out all documents in sequences of at most `window` tokens.

    `tokenizer` is the path of a tokenizers file as WordIds takes it; environment variables in it
    are resolved on the executors. A document's tokens are its ids, then `end_id`; null
    and empty texts have the end alone. Returns one row per piece: doc_id, start (the document's tokens
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    Sequences are full, or as long as a power of two. Rows that share a doc_id are packed
    each on its own. Sequence ids rise with the columns `order`, or else with the order in which Spark
    reads the documents; columns other than these, doc_id and text are ignored.
    """
    ordered = documents.orderBy(*order) if order else documents
    documents, ordered = (d.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) for d in (documents, ordered))
    rarity = documents.sparkSession.sparkContext.broadcast(term_rarity(documents))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        shard = Shard(rarity.value, window)

        def pieces() -> Iterator[pa.RecordBatch]:
            nonlocal first, shard
            names, ids = pa.concat_arrays(shard.names), np.concatenate(shard.ids)
            size = np.concatenate(shard.lengths)
            begin = np.cumsum(size) - size
            d, start, length, sequence, offset = np.array(list(shard.pack()), np.int64).T
            at = begin[d] + start
            order = np.repeat(at - (np.cumsum(length) - length), length) + np.arange(length.sum())
            edges = np.concatenate(([0], np.cumsum(length * 4))).astype(np.int32)
            laid = pa.Array.from_buffers(pa.binary(), len(d), [None, pa.py_buffer(edges), pa.py_buffer(ids[order].astype("<u4"))])
            yield pa.record_batch({"doc_id": names.take(pa.array(d)), "start": start, "length": length, "ids": laid,
                                   "doc_tokens": size[d], "sequence_id": sequence + first, "offset": offset})
            first += int(sequence.max()) + 1
            shard = Shard(rarity.value, window)

        held = 0
        for part in W.slices(batches):
            found = stretches(part.column("text"))
            held = shard.add(part.column("doc_id"), found, *word_ids(tokenizer).encode(found, end_id))
            if held >= SHARD_TOKENS:
                yield from pieces()
                held = 0
        if held:
            yield from pieces()

    return ordered.mapInArrow(packed, PIECES)
