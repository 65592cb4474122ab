"""Language prediction, target-like drawing and source comparison against brute force and held-out texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from badgeworks.llm import divergence, languages, ranks, resampling
from badgeworks.llm.transducer import Transducer, build

DOCS = "doc_id long, text string, lang string, source string, score double, rank int, bucket string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up syllables stand for the spelling habits of three languages.
SYLLABLES = {"aa": ["the", "ing", "wh", "ou", "sh", "ea"], "bb": ["sch", "ung", "ei", "ü", "ver", "cht"], "cc": ["ción", "os", "ll", "ñ", "que", "ar"]}


def made_up_texts() -> list[tuple]:
    """Texts of three made-up languages, and odd rows: null, empty, without letters, very long, repeated."""
    rnd, rows = random.Random(5), []
    for i in range(240):
        lang = list(SYLLABLES)[i % 3]
        words = ["".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(rnd.randint(5, 60))]
        rows.append((i, " ".join(words).capitalize() + ".", lang, f"s{i % 4}"))
    rows += [(900, None, "aa", "s0"), (901, "", "bb", None), (902, "123 -- 45", None, "s1"), (903, "xthe " * 9000, "aa", "s9"), (904, "x" * 3000, None, None),
             (905, rows[0][1], "aa", "s0"), (906, rows[0][1], "aa", "s0"), (906, rows[0][1], "aa", "s0"), (None, rows[1][1], "bb", "Sé")]
    return [(*r, 0.5, 7, "own") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id > 1000000")


def longest_matches(text: str, learnt: str) -> int:
    """Phrases of a greedy parse, by plain search."""
    at, phrases = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in learnt:
            size += 1
        at, phrases = at + size, phrases + 1
    return phrases


def test_phrases_equal_a_plain_parse():
    rnd = random.Random(2)
    learnt = ["".join(rnd.choices("abcd", k=400)), "".join(rnd.choices("abce ", k=300))]
    texts = ["".join(rnd.choices("abcdez ", k=n)) for n in (1, 7, 80, 500)]
    parser = languages.Parser([(str(i), len(t), languages.suffix_automaton(t.encode()).tobytes()) for i, t in enumerate(learnt)])
    offsets = np.cumsum([0] + [len(t) for t in texts])
    found = parser.phrases(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    assert found.tolist() == [[longest_matches(t, known) for t in texts] for known in learnt]


def test_held_out_texts_get_their_language(docs):
    held = F.col("doc_id") % 5 == 0
    found = {r["doc_id"]: r for r in languages.predict_languages(docs, ~held).collect()}
    for i, text, lang, *_ in made_up_texts():
        if text is None or not re.search(r"[^\W\d_]", text):
            assert (found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0)
        elif lang:
            assert found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1
    assert languages.predict_languages(docs, ~held).count() == docs.count()


def test_languages_of_odd_tables(docs, none):
    assert languages.predict_languages(none, F.lit(True)).count() == 0
    unlabelled = languages.predict_languages(docs.withColumn("lang", F.lit(None)), F.lit(True))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}


def test_the_learnt_sample_is_bounded(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("abc def ghi").alias("text"), F.lit("aa").alias("lang"))
    (_, size, _), = languages.learn_languages(many, texts=20, most=100)
    assert 90 <= size <= 110


def buckets(text) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_drawing_equals_brute_force(spark, docs, none):
    target = ["The whing shea " * 5, "ouing", None, ""]
    rows = [r for r in made_up_texts() if r[0] is not None and r[0] != 906]
    unique = docs.where("doc_id IS NOT NULL AND doc_id <> 906")
    own, wanted = Counter(), Counter()
    for r in rows:
        own.update(buckets(r[1])[1])
    for text in target:
        wanted.update(buckets(text)[1])
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000)))) for b in range(10_000)]
    expected = {}
    for i, text, *_ in rows:
        words, found = buckets(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, words]
    able = sorted((i for i, e in expected.items() if e[4] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[:25 * len(able) // 100]):
        expected[i][3] = rank + 1
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    assert {r["doc_id"]: list(r)[1:] for r in resampling.resample(unique, texts).collect()} == {i: e[:4] for i, e in expected.items()}
    assert resampling.resample(none, texts).count() == 0
    assert resampling.resample(unique, texts.limit(0)).count() == len(rows)


def test_repeated_and_null_ids_are_drawn_one_by_one(spark):
    text = " ".join(f"w{i}" for i in range(30))
    same = spark.createDataFrame([(5, text)] * 30 + [(None, text)] * 10, "doc_id long, text string")
    found = resampling.resample(same, same, percent=50)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == list(range(1, 21))


def test_a_bracket_that_misses_the_cutoff_is_widened(spark):
    scored = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 700).alias("score"), F.col("id").alias("_row"))
    places = sorted((-(i % 700), i) for i in range(2000))
    for wanted in (1, 333, 2000):
        last = resampling.last_drawn(scored, wanted, 2000, margin=1e-9)
        drawn = scored.where(F.struct(*resampling.drawing_order()) <= last)
        assert {r["doc_id"] for r in drawn.collect()} == {i for _, i in places[:wanted]}


def test_ranks_follow_the_order(spark):
    rows = spark.range(5000).withColumn("key", F.xxhash64("id") % 50)
    found = ranks.ranked(rows.repartition(7), [F.desc("key"), F.asc("id")]).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 5001))
    assert [(-r["key"], r["id"]) for r in found] == sorted((-r["key"], r["id"]) for r in found)


def test_transducer_gives_ordinals_and_terms():
    rnd = random.Random(4)
    held = sorted({"".join(rnd.choices("abcé", k=rnd.randint(1, 7))).encode() for _ in range(900)} | {b"x" * 3000})
    asked = [*held, b"q", b"abcabcabcabc", held[5] + b"q"]
    size = np.array([len(t) for t in asked])
    transducer = Transducer(build(held))
    found = transducer.ordinals(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(size) - size, size)
    assert found.tolist() == [*range(len(held)), -1, -1, -1]
    assert [transducer.spell(i) for i in range(len(held))] == held
    assert len(build([b"aing", b"bing", b"cing"])) < 3 * 4  # shared endings


def differences(rows, least: int, top: int) -> set[tuple]:
    documents, counts, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents[lang or ""].update(set(words))
        counts[lang or ""][source or ""].update(words)
    for lang, sources in counts.items():
        kept = sorted(w for w, n in documents[lang].items() if n >= least)

        def shares(count):
            size = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // size for w in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in p:
            apart = {o: sum((p[s][w] - p[o][w]) ** 2 // (p[s][w] + p[o][w]) for w in kept) for o in p if o != s}
            more = {w: (p[s][w] - q[w]) ** 2 // (p[s][w] + q[w]) for w in kept if sources[s][w] and p[s][w] > q[w]}
            for part, found, most in (("pair", apart, None), ("term", more, top)):
                ordered = sorted(found, key=lambda item: (-found[item], item.encode()))[:most]
                out |= {(lang, s, part, item, found[item], k + 1) for k, item in enumerate(ordered)}
    return out


@pytest.mark.parametrize("block", [divergence.BLOCK, 5])
def test_source_differences_equal_brute_force(docs, block):
    found = [tuple(r) for r in divergence.compare_sources(docs, least=3, top=4, block=block).collect()]
    assert len(found) == len(set(found)) and set(found) == differences(made_up_texts(), 3, 4)


def test_sources_without_kept_terms(spark, none):
    assert divergence.compare_sources(none).count() == 0
    few = spark.createDataFrame([("a b", "xx", "s1"), (None, "xx", "s2")], "text string, lang string, source string")
    assert {tuple(r) for r in divergence.compare_sources(few).collect()} == {("xx", "s1", "pair", "s2", 0, 1), ("xx", "s2", "pair", "s1", 0, 1)}


def test_shares_are_exact_for_large_counts():
    count, size = 99_999_999_999_997, 300_000_000_000_001
    assert divergence.share(np.array([count]), size).tolist() == [1 + 10**9 * count // size]
