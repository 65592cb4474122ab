"""Corpus jobs over the tables of a folder: one function of (session, folder) per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeworks.llm import (divergence, jaccard, language_model, languages, merkle, mixing, packing, resampling, search, tokens, toxicity,
                            urls)
from badgeworks.tables import load

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
COUNTING_MODEL = "$TOKENIZER_DIR/piece_bpe_32k.model"
PACKING_TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"


def held_out(parts: int, rest: int = 2) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id leaves `rest` when divided by `parts`."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == rest


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return search.top_matches(load(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.count_tokens(load(spark, root, "documents"), COUNTING_MODEL)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy."""
    return merkle.compare_edits(load(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return urls.judge_urls(load(spark, root, "pages"), URL_RULES)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs."""
    return jaccard.link_documents(load(spark, root, "documents"))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = packing.pack_documents(load(spark, root, "documents"), PACKING_TOKENIZER)
    return pieces.withColumn("ids_crc32", F.crc32("ids")) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents that are not held out."""
    found = toxicity.score_toxicity(load(spark, root, "documents"), load(spark, root, "labels"), ~held_out(4))
    return found.select("doc_id", held_out(4).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mixture of all sources takes, and where it comes in the training order."""
    return mixing.training_order(mixing.mix_sources(load(spark, root, "documents"))) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "position", "place")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a word model learnt from those that are not held out."""
    found = language_model.score_documents(load(spark, root, "documents"), ~held_out(7))
    return found.withColumn("held_out", held_out(7)) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from documents with a language that are not held out."""
    kept = held_out(5, rest=0)
    found = languages.predict_languages(load(spark, root, "documents"), ~kept)
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score")


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble those of the benchmark texts."""
    return resampling.resample(load(spark, root, "documents"), load(spark, root, "benchmark"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.compare_sources(load(spark, root, "documents"))
