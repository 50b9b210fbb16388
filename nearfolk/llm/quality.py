"""Quality rules and a likelihood-ratio test against trusted text, in built-in functions only.

Every text is a bag of words and word pairs, hashed into buckets.  Two
multinomial models over the buckets are counted, one from trusted documents and
one from the whole corpus.  A document's score is the mean log ratio of the two
over its words and pairs: below 0 it looks less like trusted text than the
corpus does.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.llm.sampling import sample_by_hash

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def word_hashes(text: Column) -> Column:
    """Hash of each word, in order; words end at ASCII white space."""
    words = F.split(F.btrim(text, F.lit(SPACE)), "[ \\t\\n\\x0B\\f\\r]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def runs(hashes: Column, length: int) -> Column:
    """Hash of each run of ``length`` words."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + n) for n in range(1, length))))


def features(hashes: Column, buckets: int) -> Column:
    """Bucket of each word and of each pair of neighbours."""
    return F.transform(F.concat(hashes, runs(hashes, 2)), lambda x: F.pmod(x, F.lit(buckets)).cast("int"))


def log_ratios(documents: DataFrame, trusted: DataFrame, max_trusted: int, buckets: int, prior: float) -> DataFrame:
    """One row with ``ratios``: per bucket the log of its share in trusted text over that in all text.

    ``prior`` occurrences with the corpus's own share are added to each bucket
    of the trusted model, so that rare buckets, and all of them without trusted
    text, say little.
    """
    flags = sample_by_hash(trusted.select("doc_id").distinct(), "doc_id", max_trusted)
    # At most max_trusted ids, so texts stay where they are read.
    flags = F.broadcast(flags.withColumn("is_trusted", F.lit(1)))
    texts = documents.select("doc_id", "text").join(flags, "doc_id", "left")
    hashes = texts.select("is_trusted", word_hashes(F.col("text")).alias("hashes"))
    counts = (
        hashes.select("is_trusted", F.explode(features(F.col("hashes"), buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("is_trusted").alias("trusted"))
    )
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    table = every.join(counts, "bucket", "left").na.fill(0).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("counts"),
        F.sum("corpus").alias("corpus"),
        F.sum("trusted").alias("trusted"),
    )

    def ratio(row: Column) -> Column:
        expected = row["corpus"] * F.try_divide("trusted", "corpus")
        return F.coalesce(F.log((row["trusted"] + prior) / (expected + prior)), F.lit(0.0))

    ratios = F.transform("counts", ratio)
    return checkpoint(table.select(ratios.alias("ratios")))


def judge_documents(
    documents: DataFrame,
    trusted: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = -0.03,
    max_trusted: int = 100_000,
    buckets: int = 10_000,
    prior: float = 100.0,
) -> DataFrame:
    """Each row of ``documents`` as ``document``, with its measures, ``score`` and whether it is ``kept``.

    Measures: ``n_words``; ``word_chars``, the characters in them; ``n_symbols``,
    characters typical of markup; ``n_dup_lines``, lines with a word that equal
    an earlier one; ``n_repeat_words``, words in windows of three that occur
    twice or more.  ``base_failed`` marks texts of under ``min_words`` words or
    with over ``max_repeat_percent`` percent of them in repeats.  The others are
    kept if their mean log ratio reaches ``min_score``.  ``trusted`` lists the
    ``doc_id`` of documents known to be good, of which ``max_trusted`` at most,
    chosen by hash, make up the trusted model.  Null and empty texts have no words.
    """
    n_words = F.size("hashes").cast("long")
    ratios = log_ratios(documents, trusted, max_trusted, buckets, prior)
    ordered = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")

    def repeated(row: Column, i: Column) -> Column:
        return (row["hash"] == F.get("ordered", i - 1)["hash"]) | (row["hash"] == F.get("ordered", i + 1)["hash"])

    places = F.sort_array(F.transform(F.filter("ordered", repeated), lambda row: row["at"]))
    # A window adds the words up to the next repeated window, three at most.
    added = F.transform("places", lambda at, i: F.coalesce(F.least(F.get("places", i + 1) - at, F.lit(3)), F.lit(3)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    total = F.aggregate("buckets", F.lit(0.0), lambda sum_, bucket: sum_ + F.get("ratios", bucket))
    judged = (
        documents.select(F.struct(*documents.columns).alias("document"))
        .withColumn("text", F.coalesce("document.text", F.lit("")))
        .withColumn("hashes", word_hashes(F.col("text")))
        .withColumn("lines", lines)
        .withColumns({"windows": runs(F.col("hashes"), 3), "buckets": features(F.col("hashes"), buckets)})
        .withColumn("ordered", F.when(repeats, ordered))
        .withColumn("places", places)
        .withColumn("ratios", ratios.scalar())
        .select(
            "document",
            n_words.alias("n_words"),
            F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(added, F.lit(0), lambda sum_, n: sum_ + n), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.coalesce(F.try_divide(total, F.size("buckets")), F.lit(0.0)).alias("score"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )
    # Filters stop at these counts; further down they would repeat the work on each word.
    return judged.observe(f"judged {uuid4()}", F.count("*").alias("documents"), F.count_if("kept").alias("kept"))
