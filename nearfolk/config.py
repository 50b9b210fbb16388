"""Session-level settings: where lineage cuts and job outputs are written.

Both live in the shared folder that the cluster names in
``spark.checkpoint.dir`` so that any executor can read them back after a
failure and a later session finds the same stores.  A session that names no
such folder uses one below its warehouse (``spark.sql.warehouse.dir``), which
is shared too.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.nearfolk.output.dir"
# Bumped when the layout of persistent stores or streaming checkpoints changes.
STORE_VERSION = "v2"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, also registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        if current is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/nearfolk-checkpoints"
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write; defaults to a subfolder of the checkpoint folder."""
    conf = spark.conf.get(OUTPUT_CONF, None)
    return (conf or checkpoint_root(spark) + "/nearfolk-output").rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_path(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of a persistent store: the same job over the same input reuses it."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{STORE_VERSION}/{job}/{key}"


def run_path(spark: SparkSession, job: str) -> str:
    """Fresh folder for a one-off output of this run; never reused, never removed."""
    return f"{output_root(spark)}/{STORE_VERSION}/runs/{job}/{uuid.uuid4().hex}"
