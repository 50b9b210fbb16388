"""The operators applied to the stored tables: one ``(spark, folder)`` function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfolk.llm import (
    configurations,
    decontamination,
    language_model,
    licences,
    lines,
    packing,
    quality,
    secrets,
    simhash,
    toxicity,
)
from nearfolk.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", ("doc_id", "text"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document over 3-word shingles and its group within 3 bits."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, distance=3)
    return found.withColumn("fingerprint", hex64("fingerprint"))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with licence sentences, and the licences these state."""
    return licences.scan_licences(documents(spark, folder))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the passages they share."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.benchmark_overlaps(documents(spark, folder), benchmark)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, score and verdict of every document; the labelled good ones are the trusted text."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    judged = quality.judge_documents(documents(spark, folder), trusted)
    return judged.select("document.doc_id", "*").drop("document")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of pattern findings, and all spans as text."""
    docs = documents(spark, folder)
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_by_patterns(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    by_pattern = F.filter("spans", lambda span: span["kind"] != "model")
    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.PATTERNS),
        F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them go as shared by three or more, and a digest of the rest."""
    return lines.drop_shared_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return packing.pack_documents(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in as few sequences of 4,096 tokens as can be found, with a checksum of each piece's ids."""
    return configurations.pack_whole_documents(documents(spark, folder)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 chance of every document under a model that learns from nine tenths of them."""
    docs = documents(spark, folder)
    model = language_model.train(docs.where(~held_out(10)))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels", ("doc_id", "toxic")).where(~held_out(5))
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scores.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(parts: int) -> Column:
    """Whether a document is in the ``1 / parts`` that models never learn from."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(remainder == 0, F.lit(False))


def hex64(column: str) -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0")
