"""From raw documents to packed training sequences.

Stages run in order, each over all that the one before kept: documents that fail
the quality rules go, shared lines stay in one document, one of each group of
near-duplicates stays, documents with benchmark passages go, and the rest is
tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfolk.config import run_path
from nearfolk.llm.decontamination import without_benchmark
from nearfolk.llm.lines import drop_shared_lines
from nearfolk.llm.packing import pack_documents
from nearfolk.llm.quality import judge_documents
from nearfolk.llm.simhash import drop_near_duplicates
from nearfolk.sources.sinks import write_table
from nearfolk.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged against those labelled good."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    return judge_documents(docs, trusted).where("kept").select("document.*")


def keep_shared_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a later one shares; ``n_chars`` follows the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, dealt to sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", keep_shared_lines_once),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``sf_dir``; each stage's result is written as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_path(spark, name.replace(" ", "_")))
    return docs
