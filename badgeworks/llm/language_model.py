"""A hierarchical Pitman-Yor language model over words, learnt from counts of word pairs.

A word is drawn from the restaurant of the word before it, whose new tables are served by a parent
restaurant that all contexts share; the parent's new tables are words never seen before. How many
tables a dish has in each restaurant is sampled by Gibbs sweeps, and the predictions of the kept
sweeps are averaged.

Each distinct pair of neighbouring words is one row with its count, so a frequent word costs as many
rows as it has contexts, not uses. A batch of texts asks once for the counts of each of its distinct
pairs and words. How they are dealt to tasks has no bearing on the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeworks.llm import words as W
from badgeworks.llm.graph import stored
from badgeworks.llm.sums import batch_key

BLOCK_BYTES = 16 << 20
END = np.uint64(0x5EED0F7E47E4D)
SWEEPS, KEPT = 5, 3
STRENGTH = 1.0
TABLE_LIMIT = 40
TABLES = [f"tables{i}" for i in range(KEPT)]
#: What a batch looks up in one block; under the block TEXTS its documents, their sizes, its distinct words and each token's place among them.
ASKED = "block long, batch long, keys binary, docs array<long>, sizes binary, places binary"
TEXTS = -1


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, each text's end included, that of the token before, and each text's size."""
    found = W.split(part.column("text"))
    word = np.insert(found.hash, found.row[1:], END)
    return word, np.concatenate(([END], word[:-1])), np.diff(found.row) + 1


def pair_keys(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One key for each pair of hashes, the same as `pair_key`."""
    return (word << np.uint64(1) ^ word >> np.uint64(63) ^ context).view(np.int64)


def pair_key() -> Column:
    """The key of a row's word and context."""
    return F.shiftleft("word", 1).bitwiseXOR(F.shiftrightunsigned("word", 63)).bitwiseXOR(F.col("context"))


def pair_counts(documents: DataFrame) -> DataFrame:
    """Every distinct pair and how often it is seen: word, context, seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches):
            word, context, _ = tokens(part)
            _, first, seen = np.unique(pair_keys(word, context), return_index=True, return_counts=True)
            yield pa.record_batch({"word": word[first].view(np.int64), "context": context[first].view(np.int64), "seen": seen})

    return documents.select("text").mapInArrow(count, "word long, context long, seen long") \
        .groupBy("word", "context").agg(F.sum("seen").alias("seen"))


def log_tables(discount: float) -> np.ndarray:
    """Logarithms of the weights of seating c customers at t tables, for c and t up to TABLE_LIMIT."""
    out = np.full((TABLE_LIMIT + 1, TABLE_LIMIT + 1), -np.inf)
    out[1, 1] = 0
    for c in range(1, TABLE_LIMIT):
        for t in range(1, c + 2):
            stay = out[c, t] + np.log(c - discount * t) if t <= c else -np.inf
            out[c + 1, t] = np.logaddexp(stay, out[c, t - 1])
    return out


def discount_of(once: int | None, twice: int | None, least: float) -> float:
    """The discount that counts of one and of two suggest."""
    once, twice = once or 0, twice or 0
    return min(0.95, max(least, once / max(1.0, once + 2.0 * twice)))


def parent(words: DataFrame, tables: str) -> tuple[Column, float]:
    """Probability of a row's word in the shared parent, and that of a new word."""
    served = F.col(tables)
    once, twice, known, total = words.agg(F.count_if(served == 1), F.count_if(served == 2), F.count("*"), F.sum(served)).first()
    discount, total = discount_of(once, twice, 0.05), (total or 0) + STRENGTH
    return (served - discount) / total, (STRENGTH + discount * known) / total


def seat(count: np.ndarray, new: np.ndarray, weights: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of pairs with `count` customers each, where a new table opens at the rate `new`."""
    out = np.ones(len(count), np.int64)
    few = np.flatnonzero((count > 1) & (count <= TABLE_LIMIT))
    number = np.arange(1, TABLE_LIMIT + 1)
    for at in range(0, len(few), 50_000):
        some = few[at:at + 50_000]
        chance = weights[count[some], 1:] + number * np.log(new[some])[:, None]
        chance = np.cumsum(np.exp(chance - chance.max(1, keepdims=True)), axis=1)
        draw = random.random(len(some)) * chance[:, -1]
        out[some] = 1 + (chance < draw[:, None]).sum(1)
    # Many customers sit down in groups that double in size; a group opens tables at the rate of its middle.
    many = np.flatnonzero(count > TABLE_LIMIT)
    seated, tables = np.ones(len(many)), np.ones(len(many))
    while len(many) and (seated < count[many]).any():
        group = np.minimum(seated, count[many] - seated)
        rate = new[many] / (new[many] + np.maximum(seated + group / 2 - discount * tables, 0.05))
        tables += random.binomial(group.astype(np.int64), rate)
        seated += group
    out[many] = tables
    return out


def seatings(pairs: DataFrame, discount: float) -> DataFrame:
    """Pairs with the tables that each kept sweep gives them: word, context, seen and TABLES.

    A pair seen once has one table in every sweep, so only the others are seated anew.
    """
    weights = log_tables(discount)
    single = {side: stored(pairs.where("seen = 1").groupBy(side).agg(F.count("*").alias("tables")), "singles") for side in ("word", "context")}
    seats = pairs.where("seen > 1").select("word", "context", "seen", F.lit(1).cast("long").alias("tables"))
    for i in range(SWEEPS):
        words, contexts = (stored(single[side].union(seats.select(side, "tables")).groupBy(side).agg(F.sum("tables").alias("served")), "served")
                           for side in ("word", "context"))
        rated = seats.join(words.select("word", parent(words, "served")[0].alias("base")), "word") \
            .join(contexts.withColumnRenamed("served", "open"), "context") \
            .withColumn("new", (STRENGTH + discount * F.col("open")) * F.col("base")).drop("open", "base")

        def sweep(batches: Iterator[pa.RecordBatch], number: int = i) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    random = np.random.default_rng([number, batch.column("word")[0].as_py() & 0xFFFFFFFF, batch.column("context")[0].as_py() & 0xFFFFFFFF])
                    tables = seat(batch.column("seen").to_numpy(), batch.column("new").to_numpy(), weights, discount, random)
                    yield pa.record_batch({n: batch.column(n) for n in batch.schema.names if n not in ("new", "tables")} | {"tables": pa.array(tables)})

        names = [n for n in rated.columns if n not in ("new", "tables")] + ["tables"]
        seats = rated.mapInArrow(sweep, ", ".join(f"{n} long" for n in names))
        if i >= SWEEPS - KEPT:
            seats = seats.withColumn(TABLES[i - SWEEPS + KEPT], F.col("tables"))
        seats = stored(seats, "seats")
    return pairs.where("seen = 1").select("word", "context", "seen", *(F.col("seen").alias(t) for t in TABLES)) \
        .union(seats.select("word", "context", "seen", *TABLES))


def dealt(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ordered by block, and each key's place among them."""
    own, place = np.unique(keys, return_inverse=True)
    order = np.argsort(own % blocks, kind="stable")
    moved = np.empty(len(order), np.uint32)
    moved[order] = np.arange(len(order))
    return own[order], moved[place]


def ask(documents: DataFrame, blocks: int) -> DataFrame:
    """Rows of ASKED for every batch of documents: pairs in the first `blocks` blocks, words in as many more."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(W.slices(batches)):
            word, context, size = tokens(part)
            pairs, _ = dealt(pair_keys(word, context), blocks)
            words, place = dealt(word.view(np.int64), blocks)
            block, keys = [TEXTS], [words.tobytes()]
            for first, own in ((0, pairs), (blocks, words)):
                used, begin = np.unique(own % blocks, return_index=True)
                block += (first + used).tolist()
                keys += [k.tobytes() for k in np.split(own, begin[1:])]
            rest = [None] * (len(block) - 1)
            yield pa.record_batch({
                "block": pa.array(block, pa.int64()), "batch": pa.array([batch_key(number)] * len(block), pa.int64()), "keys": pa.array(keys, pa.binary()),
                "docs": pa.array([part.column("doc_id").to_pylist(), *rest], pa.list_(pa.int64())),
                "sizes": pa.array([size.astype(np.uint32).tobytes(), *rest], pa.binary()), "places": pa.array([place.tobytes(), *rest], pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(deal, ASKED)


def answer(blocks: int, asked: pa.Table, known: pa.Table) -> pa.Table:
    """Values of the keys that each batch looks up in one block, zeros for unknown ones."""
    if not asked.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "batch": pa.array([], pa.int64()), "values": pa.array([], pa.binary())})
    width = 1 if asked.column("block")[0].as_py() < blocks else 2 * KEPT + 2
    keys = known.column("key").to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    values = np.zeros((len(keys) + 1, width), np.float32)
    if len(keys):
        values[:-1] = known.column("values").combine_chunks().flatten().to_numpy().reshape(-1, width)[order]
    found = []
    for own in asked.column("keys"):
        own = np.frombuffer(own.as_buffer(), np.int64)
        at = np.searchsorted(keys, own)
        if len(keys):
            at[keys[np.minimum(at, len(keys) - 1)] != own] = len(keys)
        found.append(values[at].tobytes())
    return pa.table({"block": asked.column("block"), "batch": asked.column("batch"), "values": pa.array(found, pa.binary())})


def add_up(blocks: int, discount: float, new: list[float], table: pa.Table) -> pa.Table:
    """Score the tokens of one batch from the answers it got, and sum them over each document."""
    table = table.sort_by("block")  # the documents come first, then the answers in the order of their keys
    size, place = (np.frombuffer(table.column(c)[0].as_py(), np.uint32) for c in ("sizes", "places"))
    words = np.frombuffer(table.column("keys")[0].as_py(), np.int64).view(np.uint64)
    before = np.concatenate((np.flatnonzero(words == END), place[:-1]))
    pairs, pair = dealt(pair_keys(words[place], words[before]), blocks)
    values = np.frombuffer(b"".join(table.column("values").to_pylist()[1:]), np.float32).astype(np.float64)
    own, word = values[:len(pairs)], values[len(pairs):].reshape(len(words), -1)
    uses, base, customers, tables = word[:, 0], word[:, 1:KEPT + 1], word[:, KEPT + 1], word[:, KEPT + 2:]
    base = np.where(uses[:, None] > 0, base, new)
    above = sum((STRENGTH + discount * tables[before, i]) * base[place, i] for i in range(KEPT)) / KEPT
    score = np.log10((own[pair] + above) / (customers[before] + STRENGTH))
    begin = np.cumsum(size, dtype=np.int64) - size
    return pa.table({"doc_id": table.column("docs")[0].values, "n_tokens": size.astype(np.int64),
                     "n_known": np.add.reduceat((uses > 0).astype(np.int64)[place], begin),
                     "uses": np.add.reduceat(np.log10(uses + 1)[place], begin), "score": np.add.reduceat(score, begin)})


def score_documents(documents: DataFrame, may_learn: Column) -> DataFrame:
    """Log10 probability of every text, under the model and under smoothed word counts.

    Both learn from the documents for which `may_learn`, an expression over doc_id, holds. Tokens are
    lower-cased words (A-Z) and one end for each text, so null and empty texts have one token. Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (every count plus one,
    with one place for unknown words), score and perplexity (of the model, per token). Every row counts
    on its own, also where ids repeat or are null; columns other than doc_id and text are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(may_learn, F.lit(False)).alias("train"))
    pairs = stored(pair_counts(docs.where("train")), "pairs")
    discount = discount_of(*pairs.agg(F.count_if(F.col("seen") == 1), F.count_if(F.col("seen") == 2)).first(), 0.1)
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    seats = seatings(pairs, discount)
    words, contexts = (stored(seats.groupBy(F.col(side).alias("key")).agg(F.sum("seen").alias("uses"), *(F.sum(t).alias(t) for t in TABLES)), side)
                       for side in ("word", "context"))
    learnt, vocabulary = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    base, new = zip(*(parent(words, t) for t in TABLES))

    # A word's values are its uses and probabilities in the parent, then its customers and tables as a context.
    none = [F.lit(0.0)] * (KEPT + 1)
    sides = words.select("key", *(c.cast("double").alias(f"v{i}") for i, c in enumerate([F.col("uses"), *base, *none]))) \
        .union(contexts.select("key", *none, *(F.col(c).cast("double") for c in ("uses", *TABLES))))
    of_words = sides.groupBy("key").agg(F.array(*(F.sum(f"v{i}").cast("float") for i in range(2 * KEPT + 2))).alias("values"))
    own = sum(F.greatest(F.col("seen") - discount * F.col(t), F.lit(0.0)) for t in TABLES) / KEPT
    of_pairs = seats.select(pair_key().alias("key"), F.array(own.cast("float")).alias("values"))
    block = F.pmod("key", F.lit(blocks))
    known = of_pairs.withColumn("block", block).union(of_words.withColumn("block", block + blocks))

    asked = stored(ask(docs, blocks), "asked")
    answers = asked.where(F.col("block") != TEXTS).select("block", "batch", "keys").groupBy("block") \
        .cogroup(known.groupBy("block")).applyInArrow(lambda a, b: answer(blocks, a, b), "block long, batch long, values binary")
    summed = asked.where(F.col("block") == TEXTS).unionByName(answers, allowMissingColumns=True).groupBy("batch") \
        .applyInArrow(lambda t: add_up(blocks, discount, list(new), t), "doc_id long, n_tokens long, n_known long, uses double, score double")
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(learnt).cast("long").alias("train_tokens"),
        (F.col("uses") - F.col("n_tokens") * float(np.log10(learnt + vocabulary + 1))).alias("base_score"),
        "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
