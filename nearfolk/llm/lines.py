"""Removal of lines that many documents share, keeping each in one document.

Line hashes are range-partitioned and sorted by document, so one pass over a
partition streams each line's documents from the one that keeps it to the last.
A very common line may fill several partitions: the rows at a partition's edges
are settled with a small table of edge counts.  What returns to the documents
is a compressed bitmap of lines to keep, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint

SPACE = b" \t\n\v\f\r"
LINES = "line binary, doc_id long, text_id long, n_lines int, at array<int>"
#: Rows to drop if ``settled``, rows to decide, and (with ``documents``) what a partition's edges hold.
FOUND = LINES + ", settled boolean, documents long"


def hashed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and different line of ``min_chars`` or more: its hash and places."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text_id, text in zip(*(batch[column].to_pylist() for column in ("doc_id", "text_id", "text"))):
                places: dict[bytes, list[int]] = {}
                lines = (text or "").encode().split(b"\n")
                for at, line in enumerate(lines):
                    key = line.strip(SPACE).lower()
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        places.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
                rows += [(key, name, text_id, len(lines), at) for key, at in places.items()]
            yield _batch(rows, LINES)

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return texts.mapInArrow(hash_lines, LINES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}
    fields = pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(", "))])
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, fields)], fields)


def keep_bitmaps(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """``doc_id``, ``text_id``, ``n_dropped`` and ``keep`` for each text that loses lines.

    ``keep`` is a zlib-compressed bitmap with one bit a line, set where the line
    stays; ``text_id`` tells rows that share a ``doc_id`` apart.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decides on rows sorted by line, then from the largest document down.

        The partition before may hold larger documents of the first line, and
        the next one more documents of the last: what depends on that stays open.
        """
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out: list[tuple] = []
        number, waiting, edge = -1, [], ()
        for number, (line, same) in enumerate(groupby(rows, key=itemgetter(0))):
            waiting = []
            for count, (name, copies) in enumerate(groupby(same, key=itemgetter(1)), 1):
                largest = name if count == 1 else largest
                if number == 0:
                    out += [(*row, False, None) for row in copies]
                elif count > 1:
                    waiting += copies
                if count >= min_documents:
                    out += [(*row, True, None) for row in waiting]
                    waiting = []
                if len(out) >= 10_000:
                    yield _batch(out, FOUND)
                    out = []
            edge = (line, largest, None, None, None, None, count)
            if number == 0:
                out.append(edge)
        if number > 0:
            out += [(*row, False, None) for row in waiting] + [edge]
        yield _batch(out, FOUND)

    @F.arrow_udf("binary")
    def bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
        found = []
        for size, at in zip(n_lines.to_pylist(), dropped.to_pylist()):
            keep = np.ones(size, bool)
            keep[at] = False
            found.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(found, pa.binary())

    order = [F.col("line"), F.col("doc_id").desc()]
    lines = checkpoint(hashed_lines(documents, min_chars))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    found = checkpoint(ranged.mapInArrow(stream, FOUND))
    # At most two rows a partition.
    edges = found.where("documents is not null").groupBy("line").agg(F.sum("documents").alias("held_by"), F.max("doc_id").alias("largest"))
    rows = found.where("documents is null").join(F.broadcast(edges), "line", "left")
    open_rows = (F.col("held_by") >= min_documents) & ~F.col("doc_id").eqNullSafe(F.col("largest"))
    dropped = rows.where(F.col("settled") | open_rows).groupBy("doc_id", "text_id")
    dropped = dropped.agg(F.first("n_lines").alias("n_lines"), F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"))
    return dropped.select("doc_id", "text_id", F.size("at").alias("n_dropped"), bitmap("n_lines", "at").alias("keep"))


def drop_shared_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents`` without the lines that ``min_documents`` or more of them share.

    Lines count as equal when they are so without ASCII white space at both
    ends and with A-Z in lower case.  A shared line of at least ``min_chars``
    characters stays only in the document with the largest ``doc_id`` that has
    it, there as often as it occurs.  All columns are returned, ``text`` with
    the lines that stay, and ``n_lines`` and ``n_dropped`` (in place of columns
    of these names).  A null text is an empty line and gives an empty text.
    Rows with one ``doc_id`` count as one document, and so do those with none,
    which is smaller than all others.
    """

    @F.arrow_udf("string")
    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        found = []
        for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
            if bitmap is None:
                found.append(None)
                continue
            lines = (text or "").split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
            found.append("\n".join(line for line, stays in zip(lines, keep) if stays))
        return pa.array(found, pa.string())

    bitmaps = keep_bitmaps(documents, min_chars, min_documents).alias("b")
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.xxhash64("d.text") == F.col("b.text_id"))
    joined = documents.alias("d").join(bitmaps, same, "left")
    text = F.coalesce("d.text", F.lit(""))
    # Only texts that lose lines travel to Python.
    losing = F.when(F.col("b.keep").isNotNull(), text)
    changed = {
        "text": F.coalesce(kept(losing, "b.keep"), text),
        "n_lines": F.length(text) - F.length(F.replace(text, F.lit("\n"))) + F.lit(1).cast("long"),
        "n_dropped": F.coalesce("b.n_dropped", F.lit(0)).cast("long"),
    }
    columns = [name for name in documents.columns if name not in changed or name == "text"]
    return joined.select(
        *(changed[name].alias(name) if name == "text" else F.col(f"d.`{name}`") for name in columns),
        *(changed[name].alias(name) for name in ("n_lines", "n_dropped")),
    )
