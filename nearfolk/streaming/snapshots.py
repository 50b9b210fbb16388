"""Versioned, append-only state for ``foreachBatch`` streams.

Each micro-batch writes what it adds, already aggregated, as a new folder
``snap=<batch id>/attempt=<uuid>``; readers aggregate over all of them.  Now and
then a batch writes the whole sum instead, and readers start from there.  A
folder counts once its writer has committed (``_SUCCESS`` present).  When a
stream restarts, Spark replays the last uncommitted batch with the same rows;
a batch that is already committed is skipped, so no row is lost or counted
twice.  Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_is_dir(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_attempts(spark: SparkSession, path: str) -> list[str]:
    """Completely written folders ``attempt=<uuid>`` matching ``path``, in order of their paths."""
    fs, jvm = _fs(spark, path.split("*")[0])
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/attempt=*/_SUCCESS"))
    return sorted(st.getPath().getParent().toString() for st in found or [])


def write_attempt(df: DataFrame, path: str) -> str:
    """Write ``df`` to a new attempt folder below ``path``: a stopped write never stands in the way."""
    folder = f"{path}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


class SnapshotStore:
    """Partial results of one table, keyed by micro-batch id."""

    #: Every so many batches the sum over all is written in place of a part.
    COMPACT_EVERY = 64

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        """One committed folder per batch."""
        found = committed_attempts(self.spark, f"{self.path}/snap=*")
        return {int(folder.rsplit("/", 2)[1].split("=", 1)[1]): folder for folder in reversed(found)}

    def has(self, batch_id: int) -> bool:
        return batch_id in self._committed()

    def last_batch(self) -> int:
        """The latest committed batch, or -1."""
        return max(self._committed(), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Parts whose sum is the state after all batches, or after those before ``before``."""
        done = {b: p for b, p in self._committed().items() if before is None or b < before}
        whole = max((b for b in done if self._is_whole(b)), default=-1)
        parts = [p for b, p in done.items() if b >= whole]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def _is_whole(self, batch_id: int) -> bool:
        return batch_id % self.COMPACT_EVERY == self.COMPACT_EVERY - 1

    def add(self, part: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Commit the part of ``batch_id`` unless that is done; ``merge`` sums up parts."""
        if self.has(batch_id):
            return
        names = [f.name for f in self.schema.fields]
        out = part.select(*names)
        if self._is_whole(batch_id):
            out = merge(self.read(before=batch_id).unionByName(out)).select(*names)
        write_attempt(out, f"{self.path}/snap={batch_id:012d}")


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """Changes whenever a file of the stored table is added, removed or written anew."""
    files = sorted(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").inputFiles())
    found = []
    for file in files:
        fs, jvm = _fs(spark, file)
        status = fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)))
        found.append(f"{file} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(found).encode()).hexdigest()[:16]


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files.

    A table stored as a folder of parquet files is streamed file by file; a
    table stored as a single ``NAME.parquet`` file is picked out of its folder
    with a glob filter.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_fold(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``on_batch`` over every available micro-batch, then stop.

    The checkpoint folder records which batches are done, so a later call
    resumes where the previous one stopped.
    """
    q = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def fold_into(
    store: SnapshotStore, part: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that adds ``part`` of each batch to ``store``."""
    return lambda batch, batch_id: store.add(part(batch), batch_id, merge)
