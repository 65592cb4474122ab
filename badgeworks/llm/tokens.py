"""Token counts of whole texts under a byte-pair vocabulary, without building the ids.

Each word's symbols form a linked list, and a heap holds its mergeable neighbours by rank. The
best pair is merged until none is left, so a text has as many tokens as initial symbols minus
merges. Words repeat, so each worker keeps the counts of the distinct ones that it has met.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeworks.llm import words as W

MARK = "▁"
KEPT_WORDS = 800_000


class PairMerger:
    """Merge rules of a SentencePiece byte-pair model: a pair merges when the joined piece exists."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(path))
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.rank = {pieces[i]: int(-model.get_score(i)) for i in plain}
        self.bytes = any(model.is_byte(i) for i in range(len(pieces)))
        #: Words are independent if no piece goes on after a space mark, and lines if no piece holds a line end.
        self.by_word = not any(MARK in p.lstrip(MARK) for p in self.rank)
        self.by_line = not any("\n" in p for p in self.rank)
        self.known: dict[bytes, int] = {}

    def count(self, word: str) -> int:
        """Tokens of one stretch of text in which spaces are marks."""
        part, ranks, end = list(word), self.rank, len(word)
        total = end
        if self.bytes and not word.isascii():
            total += sum(len(c.encode()) - 1 for c in part if c not in ranks)
        # A heap entry is rank * end + place: the lowest rank first, then the leftmost.
        heap = [ranks[pair] * end + i for i, pair in enumerate(map(add, part, part[1:])) if pair in ranks]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            rank, i = divmod(heappop(heap), end)
            j = after[i]
            if j >= end or not part[i]:
                continue
            pair = part[i] + part[j]
            if ranks.get(pair) != rank:
                continue  # one side has been merged meanwhile
            part[i], part[j] = pair, ""
            total -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get(pair + part[k])) is not None:
                    heappush(heap, rank * end + i)
            k = before[i]
            if k >= 0 and (rank := ranks.get(part[k] + pair)) is not None:
                heappush(heap, rank * end + k)
        return total

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        column = pc.replace_substring(pc.fill_null(column, ""), MARK, " ")
        column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
        data, offsets = W.text_bytes(column)
        begins = np.zeros(len(data), bool)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        if self.by_word:
            space = data == 32
            begins[1:] |= space[1:] & ~space[:-1]
        if self.by_line:
            line = data == 10
            begins |= line
            begins[1:] |= line[:-1]
        found = W.marked(data, offsets, begins, np.ones(len(data), bool))
        distinct, code = found.distinct()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known, each = self.known, np.empty(len(distinct), np.int64)
        for i, word in enumerate(distinct):
            n = known.get(word)
            if n is None:
                n = self.count(word.decode().replace(" ", MARK))
                if len(word) < 64:
                    known[word] = n
            each[i] = n
        return W.by_row(each[code], found.row)


@lru_cache(2)
def merger(path: str) -> PairMerger:
    """The merge rules of this worker, with the words that it has met."""
    return PairMerger(path)


def count_tokens(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds `limit` tokens.

    `model` is the path of a SentencePiece byte-pair model; environment variables in it are
    resolved on the executors. Null and empty texts have 0 bytes and 0 tokens. Columns other than
    doc_id and text are ignored, and repeated rows give repeated results.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches):
            text = part.column("text")
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_bytes": pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()),
                "n_tokens": pa.array(merger(model).counts(text), pa.int64())})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)
