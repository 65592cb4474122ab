"""Score texts for toxicity by abusive words, misspelt ones included, and the words around them.

A trie holds the lexicon. The Levenshtein automaton of a word runs along its branches and gives up a
branch once every state is out of reach, so near spellings are found without comparing with each
term. Around each find, a window of words tells quoted or reported speech from abuse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from badgeworks.llm import words as W
from badgeworks.llm.graph import stored

#: Common insults in English, German, French and Spanish; labelled texts add to them.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown", "imbecile",
           "bastard", "retard", "dumbass", "asshole", "bitch", "trottel", "arschloch", "dummkopf", "abschaum", "connard", "salaud",
           "abruti", "ordure", "idiota", "imbécil", "estúpido", "basura", "cabrón", "gilipollas")
#: Words that report what others said, and words that address the reader.
REPORTING = {b"said", b"says", b"called", b"quote", b"quoted", b"wrote", b"word", b"term", b"insult", b"insults", b"slur", b"sagte", b"dit", b"dijo"}
ADDRESSING = {b"you", b"your", b"you're", b"youre", b"du", b"dein", b"tu", b"vous", b"eres", b"usted"}
QUOTES = '"“”„«»‘’\''
EDGE = " \t.,;:!?#$%&*()[]{}<>|/\\-_=+~^`@" + QUOTES
FEATURES = ["_plain", "_misspelt", "_quoted", "_addressed", "_share"]
TRAINING_ROWS = 20_000
REACH = 8


class Lexicon:
    """A trie of terms that finds a word's term within a distance fit for its length."""

    def __init__(self, terms: tuple[str, ...]):
        self.trie: dict = {}
        #: By word length: term beginnings and endings, one of which a word within one edit keeps.
        self.heads: dict[int, set[str]] = {}
        self.tails: dict[int, set[str]] = {}
        for term in terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            half = len(term) // 2
            for size in range(len(term) - 1, len(term) + 2):
                self.heads.setdefault(size, set()).add(term[:half])
                self.tails.setdefault(size, set()).add(term[half:])
                self.tails[size].add(term[half + 1:])  # where the two letters in the middle change places
        self.known: dict[str, int] = {}

        self.halves = sorted({k for term in terms for k in (len(term) // 2, len(term) - len(term) // 2, (len(term) - 1) // 2)})

    @staticmethod
    def allowed(term: str, word: str) -> int:
        """One edit from five letters on, but none that changes the length of a five-letter term."""
        return int(len(term) > 5 or len(term) == 5 == len(word))

    def distance(self, word: str) -> int | None:
        """Edits between the word and its nearest term, if they are few enough."""
        size = len(word)
        heads, tails = self.heads.get(size), self.tails.get(size)
        if heads is None:
            return None
        for k in self.halves:
            if word[:k] in heads or word[-k:] in tails:
                break
        else:
            return None
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = self._search(word)
        found = self.known[word]
        return None if found < 0 else found

    def _search(self, word: str) -> int:
        best, todo = -1, [(self.trie, "", None, list(range(len(word) + 1)))]
        while todo:
            node, last, before, states = todo.pop()
            if "" in node and states[-1] <= self.allowed(node[""], word) and (best < 0 or states[-1] < best):
                best = states[-1]
            for letter, child in node.items():
                if letter:
                    after = [states[0] + 1]
                    for i, own in enumerate(word):
                        step = min(states[i + 1] + 1, after[i] + 1, states[i] + (own != letter))
                        if before and i and own == last and word[i - 1] == letter:
                            step = min(step, before[i - 1] + 1)  # two neighbours changed places
                        after.append(step)
                    if min(after) <= 1:
                        todo.append((child, letter, states, after))
        return best


def _clean(word: bytes) -> str:
    return word.decode().strip(EDGE).lower()


def features(documents: DataFrame, terms: tuple[str, ...], kept: tuple[str, ...]) -> DataFrame:
    """Counts of a text's finds: plain, misspelt, quoted and addressed to the reader, and their share of all words.

    Counts are logarithms of one more than the number. The columns `kept` come along.
    """
    names = list(kept)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for part in W.slices(batches):
            found = W.split(part.column("text"))
            distinct, code = found.distinct()
            edits = np.array([-1 if (d := lexicon.distance(_clean(w))) is None else d for w in distinct], np.int64)
            counts = np.zeros((part.num_rows, 4))
            hits = np.flatnonzero(edits[code] >= 0) if len(distinct) else code
            rows = np.searchsorted(found.row, hits, side="right") - 1
            for at, row in zip(hits.tolist(), rows.tolist()):
                near = [distinct[c] for c in code[max(found.row[row], at - REACH):min(found.row[row + 1], at + REACH + 1)]]
                here = min(REACH, at - int(found.row[row]))
                opened = any(w.decode()[0] in QUOTES for w in near[max(0, here - 4):here + 1])
                closed = any(w.decode().rstrip(".,;:!?")[-1:] in tuple(QUOTES) for w in near[here:here + 5])
                quoted = opened and closed or any(w in REPORTING for w in near)
                counts[row, 2 if quoted else int(edits[code[at]] > 0)] += 1
                counts[row, 3] += any(w in ADDRESSING for w in near)
            share = counts[:, :3].sum(1) / np.maximum(1, np.diff(found.row))
            values = [*np.log1p(counts).T, np.sqrt(share)]
            yield pa.record_batch([part.column(n) for n in names] + [pa.array(v) for v in values], names + FEATURES)

    chosen = documents.select(*dict.fromkeys([*names, "text"]))
    schema = T.StructType([chosen.schema[n] for n in names] + [T.StructField(f, T.DoubleType()) for f in FEATURES])
    return chosen.mapInArrow(describe, schema)


def learn_terms(labelled: DataFrame, least_share: float = 0.01) -> tuple[str, ...]:
    """Words that mark toxic texts: in `least_share` of them (4 at least), and seldom in others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches):
            distinct, code = W.split(part.column("text")).distinct()
            if not distinct:
                continue
            row = np.repeat(np.arange(part.num_rows), np.diff(W.split(part.column("text")).row))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            pair = np.unique(row * len(distinct) + code)
            in_toxic = np.bincount(pair % len(distinct), toxic[pair // len(distinct)], len(distinct)).astype(np.int64)
            in_all = np.bincount(pair % len(distinct), minlength=len(distinct))
            yield pa.record_batch({"word": pa.array([_clean(w) for w in distinct], pa.string()), "toxic": in_toxic, "all": in_all})

    total = labelled.where("toxic = 1").count()
    words = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, all long") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    marked = words.where((F.length("word") >= 4) & (F.col("toxic") >= max(4, least_share * total)) & (F.col("toxic") >= 0.9 * F.col("all")))
    return tuple(sorted(r["word"] for r in marked.orderBy(F.desc("toxic"), "word").limit(200).collect()))


def toxicity_model(documents: DataFrame, labels: DataFrame, may_learn: Column) -> tuple[tuple[str, ...], Column]:
    """The lexicon, and the probability of `toxic` as an expression over a text's features.

    Terms and weights are learnt from at most TRAINING_ROWS labelled documents.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(may_learn & F.col("toxic").isin(0, 1))
    share = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * share))
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = stored(docs.join(F.broadcast(sample), "doc_id"), "labelled")  # about TRAINING_ROWS rows
    terms = tuple(sorted({*INSULTS, *learn_terms(texts)}))
    shown = stored(features(texts, terms, ("toxic",)), "finds")
    if shown.select("toxic").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(shown)
        model = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=50).fit(vectors)
        weights, total = [float(w) for w in model.coefficients], F.lit(float(model.intercept))
    else:
        weights, total = [2.0, 1.0, 0.0, 1.0, 1.0], F.lit(-2.0)
    for name, weight in zip(FEATURES, weights):
        total += F.col(name) * weight
    return terms, 1 / (1 + F.exp(-total))


def score_toxicity(documents: DataFrame, labels: DataFrame, may_learn: Column, threshold: float = 0.3) -> DataFrame:
    """Probability that a text is toxic, and whether it reaches `threshold`.

    `labels` (doc_id, toxic) marks some documents; those for which `may_learn`, an expression over doc_id,
    holds are learnt from. Only the text enters the score. Without labels of both kinds, fixed weights
    score the finds of the built-in lexicon. Null and empty texts get the score of texts without
    finds. Returns doc_id, score and predicted (1 or 0); other columns of `documents` are ignored, and
    repeated rows give repeated results.
    """
    terms, score = toxicity_model(documents, labels, may_learn)
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return features(docs, terms, ("doc_id",)).select("doc_id", score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity stays under `threshold`, with all their columns."""
    terms, score = toxicity_model(documents, labels, F.lit(True))
    return features(documents, terms, tuple(documents.columns)).where(score < threshold).select(*documents.columns)
