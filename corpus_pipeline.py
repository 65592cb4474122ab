"""From raw documents to training windows: drop toxic texts and near copies, mix the sources, pack.

Each stage takes (session, documents, folder of the tables). `run` writes every stage's result to
the shared scratch folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeworks.llm import jaccard, jobs, mixing, packing, toxicity
from badgeworks.llm.graph import numbered, stored
from badgeworks.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity score, learnt from all labels, does not reject."""
    return toxicity.without_toxic(docs, load(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row, that with the smallest id, of each group joined by near copies; ids may repeat or be null."""
    rows, row = numbered(docs)
    groups = jaccard.link_documents(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = rows.select(row, "doc_id").join(groups, row).groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training windows: the pieces of all documents with their token ids.

    `docs` is a stored table. Spark reads its files by size, so the order in which they were written,
    the training order, is restored from their names.
    """
    written = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return packing.pack_documents(written, jobs.PACKING_TOKENIZER, order=("_file", "_place"))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder `root`."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
