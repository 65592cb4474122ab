"""Corpus operators on small made-up tables, against brute force, exact round trips or held-out accuracy."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from badgeworks.llm import extraction, graph, jaccard, language_model, merkle, mixing, packing, search, tokens, toxicity, urls

COUNTING = "$TOKENIZER_DIR/piece_bpe_32k.model"
PACKING = "$TOKENIZER_DIR/word_bpe_49k.json"
DOCS = "doc_id long, text string, source string, score double"


def corpus() -> list[tuple]:
    """Made-up texts: near copies, exact copies, odd white space, a very long text, empty and null ones."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choice("abcdefgimnorstu") for _ in range(rnd.randint(2, 9))) for _ in range(400)]
    base = [" ".join(rnd.choice(vocabulary) for _ in range(n)) for n in (60, 80, 200, 5000, 40, 12)]
    texts = [*base, base[0], base[0] + " one more", base[1].replace(" ", "\n", 9).upper(), base[2] + " tail", "", None, "  \n ", "a b",
             "a b", "A\tB", "x" * 4000, "Zwei. Drei! Vier?\nFünf, <|endoftext|> é\u0301…, it's 12 km", "\u00a0", base[3][:20000]]
    return [(7 * i - 20, t, ("s1", "s2", None, "s3")[i % 4], 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id > 1000000")


def words(text):
    return (text or "").encode().lower().split()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r["id"]: r["component"] for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def test_near_copies_equal_brute_force(docs, none):
    sets = {}
    for i, text, *_ in corpus():
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_documents(docs).collect()}
    assert found == {i: (len(s), least[i]) for i, s in sets.items()}
    assert jaccard.link_documents(none).count() == 0


def test_rows_that_the_pivot_leaves_open_are_compared(spark):
    # A chain: each text replaces the next 4 words of a 120-word text, so only neighbours are near enough.
    text, chain = [f"w{i}" for i in range(120)], []
    for k in range(12):
        chain.append((k, " ".join(text)))
        text[8 * k:8 * k + 4] = [f"n{k}{j}" for j in range(4)]
    found = jaccard.link_documents(spark.createDataFrame(chain, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_token_counts_equal_the_library(docs, none):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(COUNTING))
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in tokens.count_tokens(docs, COUNTING).collect()}
    for i, text, *_ in corpus():
        n = len(model.encode(text or ""))
        assert found[i] == (len((text or "").encode()), n, n > 4096)
    assert tokens.count_tokens(none, COUNTING).count() == 0


def test_packing_covers_every_token_once(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.expandvars(PACKING))
    found = packing.pack_documents(docs, PACKING).toPandas()
    for i, text, *_ in corpus():
        own = found[found.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
    for _, one in found.sort_values("offset").groupby("sequence_id"):
        total = int(one.length.sum())
        assert one.offset.tolist() == (one.length.cumsum() - one.length).tolist()
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack_documents(none, PACKING).count() == 0


def test_fingerprints_and_edited_texts(docs, none):
    rows = sorted(((i, t or "") for i, t, *_ in corpus()), reverse=True)
    found = {r["doc_id"]: r for r in merkle.compare_edits(docs).collect()}
    for at, (i, text) in enumerate(rows):
        after, half = rows[(at + 1) % len(rows)][1], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[i]["n_chars"] == len(text)
        assert (found[i]["near_edited"] == 1) == (edited == text) and (found[i]["near_next"] == 1) == (after == text)
        assert all((found[i]["fingerprint"] == found[j]["fingerprint"]) == (text == other) for j, other in rows)
    assert merkle.compare_edits(none).count() == 0


def tree(text):
    """Root and nodes of a text's tree, worked out plainly."""
    def node(kind, content):
        return hashlib.md5(f"{kind} {content}".encode()).hexdigest()

    clauses = [[node("clause", c) for c in re.split(r"(?<=[.,;:!?])", line)] for line in re.split(r"(?<=\n)", text)]
    paragraphs, sections, section = [node("paragraph", "".join(p)) for p in clauses], [], []
    for at, paragraph in enumerate(paragraphs):
        section.append(paragraph)
        if paragraph[-1] in "08" or at == len(paragraphs) - 1:
            sections.append(node("section", "".join(section)))
            section = []
    root = node("text", "".join(sections))
    return root, {root, *sections, *paragraphs, *(c for p in clauses for c in p)}


def test_likeness_is_the_share_of_common_nodes(docs):
    rows = sorted(((i, t or "") for i, t, *_ in corpus()), reverse=True)
    found = {r["doc_id"]: r for r in merkle.compare_edits(docs).collect()}
    for at, (i, text) in enumerate(rows):
        after, half = rows[(at + 1) % len(rows)][1], len(text) // 2
        (root, nodes), (edited_root, edited), (_, following) = tree(text), tree(text[:len(text) - half] + after[:half]), tree(after)
        assert (found[i]["fingerprint"], found[i]["edited_fingerprint"]) == (root, edited_root)
        assert found[i]["near_edited"] == pytest.approx(2 * len(nodes & edited) / (len(nodes) + len(edited)))
        assert found[i]["near_next"] == pytest.approx(2 * len(nodes & following) / (len(nodes) + len(following)))


@pytest.mark.parametrize("range_rows", [1, 10_000])
def test_next_text_in_ranges_of_any_size(spark, range_rows):
    ids = [*range(0, 9000, 3), *range(10**12, 10**12 + 5), -(2**63), 2**63 - 1]
    found = merkle.with_next_text(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), range_rows)
    ids.sort(reverse=True)
    assert {r["text"]: r["next_text"] for r in found.collect()} == {str(i): str(ids[(at + 1) % len(ids)]) for at, i in enumerate(ids)}


def test_mixture_meets_its_targets(docs, none):
    plan = mixing.mix_sources(docs).toPandas()
    assert plan.set_index("doc_id")["size"].to_dict() == {i: len(words(t)) for i, t, *_ in corpus()}
    assert (plan.taken <= 2 * plan["size"]).all() and (plan.taken >= 0).all()
    by = plan.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1e-6 and (by.target <= 2 * by["size"] + 1e-6).all()
    assert (abs(by.target - by.taken) <= 1).all()
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns and sum(len(words(r["text"])) for r in copies.collect()) == plan.taken.sum()
    assert mixing.mix_sources(none).count() == 0


def test_places_are_those_of_the_mixed_documents(docs, none):
    first = {}
    for place, row in enumerate(mixing.mixed_documents(docs).collect(), 1):
        first.setdefault(row["doc_id"], place)
    plan = mixing.training_order(mixing.mix_sources(docs)).collect()
    assert len(plan) == docs.count() and first == {r["doc_id"]: r["place"] for r in plan if r["place"]}
    assert all((r["place"] is None) == (r["taken"] == 0) for r in plan)
    assert mixing.training_order(mixing.mix_sources(none)).count() == 0


def test_mixture_does_not_depend_on_the_order_of_repeated_ids(spark):
    rows = [(i % 3, "word " * (i + 1) + f"t{i}", "web" if i % 2 else None) for i in range(24)]  # made-up texts, eight for each id

    def taken(given):
        found = mixing.mix_sources(spark.createDataFrame(given, "doc_id long, text string, source string").coalesce(1))
        return sorted(tuple(r) for r in found.select("doc_id", "size", "taken").collect())

    assert taken(rows) == taken(rows[::-1]) == taken(sorted(rows, key=lambda r: r[1][-2:]))


def test_repeated_queries_ask_once_and_different_ones_apart(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    asks = [(50, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows + asks, "vec_id long, embedding array<double>").withColumn("mark", F.lit("x"))
    found = sorted(tuple(r)[:3] for r in search.top_matches(frame, F.col("vec_id") == 50).collect())
    assert found == sorted([(50, n, 9 - n) for n in range(1, 6)] + [(50, n, n) for n in range(1, 6)])
    assert search.top_matches(frame.limit(0), F.col("vec_id") == 50).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rnd.normal(size=8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(12)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (450, [1.0, 2.0]), (500, [3.0, 1.0])]
    found = search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4), F.col("vec_id") % 50 == 0).collect()
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in rows if v and v[0] is not None and np.isfinite(v).all()}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        others = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(others, 1)}
    assert {tuple(r) for r in found} == want


def test_word_model_beats_counts_on_held_out_texts(spark, none):
    rnd = random.Random(1)  # made-up sentences with fixed word pairs
    pairs = [(f"a{i}", f"b{i}") for i in range(30)]
    rows = [(i, " ".join(w for _ in range(40) for w in rnd.choice(pairs)) + f" new{i}") for i in range(120)] + [(500, None), (501, "")]
    held = F.col("doc_id") % 4 == 0
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), ~held).toPandas()
    assert len(found) == len(rows) and (found.score < 0).all() and found.train_tokens[0] == sum(len(words(t)) + 1 for i, t in rows if i % 4)
    test = found[(found.doc_id % 4 == 0) & (found.n_tokens > 1)]
    assert (test.score > test.base_score).all() and (test.n_known == test.n_tokens - 1).all()
    assert language_model.score_documents(none, F.lit(True)).count() == 0


def test_word_model_does_not_depend_on_how_the_work_is_dealt(spark, monkeypatch):
    rnd = random.Random(5)  # made-up texts; "the" is every other word, one id is null and one repeats
    rows = [(None if i == 7 else i % 90, " ".join(f"the w{rnd.randint(0, 60)}" for _ in range(30))) for i in range(91)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    whole = language_model.score_documents(table, F.lit(True)).toPandas()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    parts = language_model.score_documents(table.repartition(5), F.lit(True)).toPandas()
    assert len(whole) == len(parts) == 91 and whole.doc_id.isna().sum() == parts.doc_id.isna().sum() == 1
    assert abs(whole.score.sum() / parts.score.sum() - 1) < 0.01 and abs(whole.base_score.sum() - parts.base_score.sum()) < 1e-6


def test_a_frequent_word_has_one_row_for_each_context(spark):
    rows = [(i, "a the b the " * 50) for i in range(40)]
    found = language_model.pair_counts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(found) == 6 and max(r["seen"] for r in found) == 2000


def test_contexts_share_no_counts(spark):
    rows = [(i, f"u{i} v{i}") for i in range(70_000)]  # more contexts than 16 bits tell apart
    found = language_model.pair_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("context").distinct().count() == 140_001


def test_seatings_of_few_customers_follow_their_exact_weights():
    # Three customers of one dish: (1-d)(2-d) at one table, 3(1-d) ways at two, 1 at three.
    assert np.allclose(np.exp(language_model.log_tables(0.5)[3, 1:4]), [0.75, 1.5, 1.0])


def toxic_corpus() -> tuple[list, list]:
    """Made-up texts; every third one insults its reader, at times misspelt."""
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choice(["the", "door", "opens", "late", "again", "today"]) for _ in range(30))
             + (rnd.choice([" you idiot", " you worthless loser", " pathetic scum"]) if i % 3 == 0 else "")) for i in range(300)]
    return rows, [(i, int(i % 3 == 0)) for i in range(300)]


def test_toxicity_on_held_out_texts(spark, docs, none):
    rows, marks = toxic_corpus()
    texts, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, toxic int")
    found = toxicity.score_toxicity(texts, labels, F.col("doc_id") < 200).where("doc_id >= 200").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in found)
    assert toxicity.without_toxic(texts, labels).count() == 200
    assert toxicity.score_toxicity(docs, labels.where("false"), F.lit(True)).count() == len(corpus())
    assert toxicity.score_toxicity(none, labels, F.lit(True)).count() == 0


def test_lexicon_distances_equal_a_plain_table():
    lexicon = toxicity.Lexicon(("idiot", "worthless"))
    assert [lexicon.distance(w) for w in ("idiot", "idi0t", "idoit", "idiots", "worthles", "worthlesss", "wrothless", "the", "")] == \
        [0, 1, 1, None, 1, 1, 1, None, None]


def test_url_rules_and_features(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    rows = ["http://a.net/x", "https://www.Example.NET/en/1?q=/de/", "http://b.org/fr/", "http://xorg/fr/", "http://c.net", None, "no url", "http://d.org?x://y/fr/"]
    rows += [f"http://site{i}.org/p/{i}" for i in range(60)] + [f"http://www.cheap-pills.org/{i}" for i in range(20)]
    found = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(8)] == [
        ("a.net", "/x", "net/"), ("www.example.net", "/en/1", "example.net/en/"), ("b.org", "/fr/", "org/fr/"), ("xorg", "/fr/", None),
        ("c.net", "", None), ("", "", None), ("", "", None), ("d.org", "", None)]
    assert [found[i]["verdict"] for i in range(3)] == ["block", "allow", "allow"]
    assert all(found[i]["verdict"] == ("block" if "pills" in rows[i] else "allow") for i in range(8, len(rows)))


def test_main_text_of_unseen_pages(spark):
    def page(i: int) -> tuple:  # made-up page
        lines = [f"Title {i}", *(f"Sentence {i} {k} & more words here." for k in range(1 + i % 5))]
        body = "".join(f"<p>{x.replace('&', '&amp;')}" for x in lines)
        return i, "u", f"<nav><a href=/>Home</a></nav><script>var x='<p>'</script><div class=ad>Buy {i} now.</div><article>{body}</article>" \
                       f"<div class=comments><p>I agree with {i}.</div><footer>&copy; {i}</footer>", "\n".join(lines)

    rows = [page(i) for i in range(80)]
    labelled = spark.createDataFrame(rows[:40], "page_id long, url string, html string, text string")
    pages = spark.createDataFrame([r[:3] for r in rows[40:]] + [(900, None, None), (901, "u", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extraction.extract_main_text(pages, labelled).collect()}
    assert found == {r[0]: r[3] for r in rows[40:]} | {900: "", 901: ""}


@pytest.mark.parametrize("after", ["<body><p>Text", "<p>Text", "<span>Text</span>", "Text", "<noscript><link><body>Text", "</head><body>Text"])
def test_a_head_ends_without_its_end_tag(after):
    found = extraction.blocks(f"<html><head>\n<meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{after}")
    assert [text for text, *_ in found] == ["Text"]


def test_pipeline_stages(spark, docs):
    labels = spark.createDataFrame(toxic_corpus()[1], "doc_id long, toxic int")
    kept = corpus_pipeline.drop_near_copies(spark, toxicity.without_toxic(docs, labels), "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in jaccard.link_documents(docs).where("doc_id = component_id").collect()}
    assert packing.pack_documents(mixing.mixed_documents(kept), PACKING).count() > 0


def test_windows_follow_the_order_in_which_files_were_written(spark, tmp_path):
    path = str(tmp_path / "mixed")
    for i in range(6):  # later files are larger, and Spark reads large ones first
        rows = [(10 * i + k, f"word{i} " * 2100) for k in range(i + 1)]
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{path}/part={i}")
    files = sorted(tmp_path.glob("mixed/part=*/*.parquet"))
    (tmp_path / "all").mkdir()
    for i, file in enumerate(files):
        (tmp_path / f"all/part-{i:05}.parquet").write_bytes(file.read_bytes())
    found = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "all")), "").where("length = 2048").orderBy("sequence_id").collect()
    ids = list(dict.fromkeys(r["doc_id"] for r in found if r["start"] == 0))
    assert ids == sorted(ids) and len(ids) == 21


def test_stages_take_repeated_and_null_ids(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(4)]  # made-up texts
    rows = [(1, texts[0], "s"), (1, texts[0], "s"), (1, texts[1], "s"), (None, texts[2], "s"), (None, texts[3], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r["text"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == sorted(texts)
    mixed = mixing.mixed_documents(docs, share=1.0, most=1.0).collect()
    assert sorted(r["text"] for r in mixed) == sorted(r[1] for r in rows)


def test_a_null_id_leaves_near_copies_linked(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(None, "another text of its own"), (5, text), (3, text + " more"), (None, text + " end")]
    found = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found if r["n_shingles"] > 1) == [(0, 3), (3, 3), (5, 3)]


def test_stages_keep_extra_columns_and_take_empty_tables(spark, docs, tmp_path):
    extra = ["_row", "_file", "_place", "_part", "_due", "_size", "size", "target"]
    wide = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in extra])
    wide.write.parquet(str(tmp_path / "wide"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for table in (wide, spark.read.parquet(str(tmp_path / "wide"))):
        for stage in (lambda d: toxicity.without_toxic(d, labels), lambda d: corpus_pipeline.drop_near_copies(spark, d, ""), lambda d: corpus_pipeline.mix(spark, d, "")):
            kept = stage(table)
            assert kept.columns == table.columns
            rows = kept.collect()
            assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in extra)
            assert stage(table.limit(0)).count() == 0


def test_the_whole_pipeline_accounts_for_every_document(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copies = {i for i, text, *_ in corpus() if text == corpus()[0][1]}
    packed = {r["doc_id"] for r in pieces}
    assert len(packed & copies) == 1 and all(r["offset"] + r["length"] <= 2048 for r in pieces)
