"""Writers: result tables, idempotent stores and CSV exports.

Every write goes to a folder under the session's output root, which lies in
the shared checkpoint folder.  One-off results get a fresh folder per run;
stores that must survive reruns are appended to only with rows whose keys
they do not hold yet, so a rerun after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it."""
    df.write.format(fmt).mode("errorifexists").save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rows of ``df`` whose ``keys`` the store at ``path`` lacks; return the store.

    The store is parquet; reruns over the same input append nothing.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        current = spark.read.schema(df.schema).parquet(path)
        df = df.join(current.select(*keys), keys, "left_anti")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _csv_field(name: str, kind: str) -> Column:
    """The column's text in a CSV line; a null is nothing, an empty string ``""``."""
    value = F.col(f"`{name}`").cast("string")
    if kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.when((value == "") | value.rlike(r'[,"\r\n]|^\s|\s\z'), quoted).otherwise(value)
    return F.coalesce(value, F.lit(""))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header.

    Strings holding a comma, quote, line break or edge space are quoted with
    inner quotes doubled; an empty string is written as ``""`` and a null as nothing.
    """
    line = F.concat_ws(",", *(_csv_field(name, kind) for name, kind in df.dtypes))
    # Row numbers start anew in each task, which writes one file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(line.alias("line"), first.alias("first"))
    header = F.lit(",".join(df.columns))
    rows = F.when(F.col("first"), F.array(header, F.col("line"))).otherwise(F.array("line"))
    lines.select(F.explode(rows).alias("value")).write.mode("errorifexists").text(path)


# Marker handed to the CSV parser for empty unquoted fields.  Only a field
# equal to it reads as null, so a quoted empty string ("") stays an empty
# string while an empty unquoted field is a null.
_NULL_MARK = "\u0000"


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` back with an explicit schema."""
    return (
        spark.read.option("header", True)
        .option("nullValue", _NULL_MARK)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )
