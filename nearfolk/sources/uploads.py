"""Parsing and validation of uploaded CSV files stored one row per physical line.

Uploads arrive as ``(file_id, file_name, line_no, line)``.  All parsing uses
native string and regex expressions, so it runs inside code generation and
scales with the number of lines; the only per-file state is the header's field
count, taken from a table with one row per file.

Rules shared by every upload:

* ``ratings_*`` and ``movies_*`` files are told apart by name; when the same
  name is uploaded again only the lowest ``file_id`` is ingested;
* a line stored twice (same file and line number) counts once;
* line 1 is the header; one trailing carriage return is dropped; empty lines
  are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from nearfolk.functions.columns import strip_one_cr

RATINGS_PREFIX = "ratings_"
MOVIES_PREFIX = "movies_"

# Whole-number text, as written for ids and epoch seconds.
INTEGER_RE = r"^[+-]?[0-9]+\z"
# Plain decimal text (no exponent), as written for star ratings.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# One CSV field: a quoted run with doubled inner quotes, or text without quotes or commas.
_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
# A movie line: exactly three fields with balanced quoting.
MOVIE_LINE_RE = "^" + _FIELD + "," + _FIELD + "," + _FIELD + r"\z"


VALID_RATING_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", TimestampType()),
    ]
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); repeated copies of a stored line collapse."""
    return lines.dropDuplicates(["file_id", "line_no"])


def first_uploads(lines: DataFrame, prefix: str) -> DataFrame:
    """Distinct lines of files named ``prefix*``, keeping only the lowest file_id per name."""
    files = lines.where(F.col("file_name").startswith(prefix))
    first = files.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    return distinct_lines(files.join(first, ["file_name", "file_id"], "left_semi"))


def _is_int(c: Column) -> Column:
    return c.rlike(INTEGER_RE) & c.try_cast("bigint").isNotNull()


def _is_epoch(c: Column) -> Column:
    """Whole seconds that a timestamp, which counts microseconds in 64 bits, can hold."""
    return _is_int(c) & (F.abs(c.try_cast("decimal(20,0)")) <= (2**63 - 1) // 1_000_000)


def _is_rating_text(c: Column) -> Column:
    v = c.try_cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return (c == "") | (c == "NaN") | (c.rlike(DECIMAL_RE) & finite)


def _rating_value(c: Column) -> Column:
    return F.when((c == "") | (c == "NaN"), F.lit(None).cast("double")).otherwise(c.try_cast("double"))


def header_fields(lines: DataFrame) -> DataFrame:
    """``(file_id, _header_n)``: comma-separated field count of each file's header line."""
    return lines.where(F.col("line_no") == 1).select(
        "file_id", F.size(F.split(strip_one_cr("line"), ",", -1)).alias("_header_n")
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Annotate ratings-file lines with their parse.

    Adds ``body`` (line without one trailing CR), ``blank``, ``header``,
    ``valid`` and the parsed ``user_id``, ``item_id``, ``rating`` and
    ``rated_at``.  A line is valid when it is not the header, not blank, has
    as many comma-separated fields as its file's header, its first two trimmed
    fields are integers, the third is empty or ``NaN`` (both null) or a finite
    decimal, and the fourth is integer epoch seconds that a timestamp can hold.
    A file without line 1 has no valid lines.
    """
    body = strip_one_cr("line")
    f = F.transform(F.split(body, ",", -1), lambda x: F.trim(x))
    with_header = lines.join(header_fields(lines), "file_id", "left")
    parsed = with_header.select(
        *lines.columns,
        "_header_n",
        body.alias("body"),
        f.alias("_f"),
    )
    n = F.size("_f")
    u, i, r, ts = (F.get(F.col("_f"), k) for k in range(4))
    valid = (
        (F.col("line_no") != 1)
        & (F.col("body") != "")
        & F.coalesce(n == F.col("_header_n"), F.lit(False))
        & (n >= 4)
        & F.coalesce(_is_int(u) & _is_int(i) & _is_rating_text(r) & _is_epoch(ts), F.lit(False))
    )
    return parsed.select(
        *lines.columns,
        "body",
        (F.col("body") == "").alias("blank"),
        (F.col("line_no") == 1).alias("header"),
        valid.alias("valid"),
        u.try_cast("bigint").alias("user_id"),
        i.try_cast("bigint").alias("item_id"),
        _rating_value(r).alias("rating"),
        F.timestamp_seconds(F.when(_is_epoch(ts), ts.try_cast("bigint"))).alias("rated_at"),
    )


def line_outcomes(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, outcome)`` per line of ratings files: ``header``, ``blank``, ``valid`` or ``invalid``.

    Only a line with nothing left is blank; one of spaces, tabs or commas is invalid.
    """
    outcome = F.when(F.col("header"), "header").when(F.col("blank"), "blank").when(F.col("valid"), "valid")
    parsed = parse_rating_lines(distinct_lines(lines))
    return parsed.select("file_id", F.col("line_no").cast("int").alias("line_no"), outcome.otherwise("invalid").alias("outcome"))


def ingest_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` for the first upload of each ratings file.

    ``valid`` has ``(file_id, line_no, user_id, item_id, rating, rated_at)``;
    ``quarantine`` has ``(file_id, line_no, line)`` for every invalid
    non-blank, non-header line.  Ids unknown to the catalogue stay valid.
    """
    p = parse_rating_lines(first_uploads(lines, RATINGS_PREFIX))
    valid = p.where("valid").select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), "user_id", "item_id", "rating", "rated_at"
    )
    bad = p.where(~F.col("valid") & ~F.col("blank") & ~F.col("header")).select("file_id", "line_no", "line")
    return valid, bad


def scan_ratings_by_position(lines: DataFrame) -> DataFrame:
    """Loose positional read of ratings files: the first three fields, the rest ignored.

    Kept lines have at least three fields, integer user and item ids and an
    empty, ``NaN`` or finite decimal rating.
    Output ``(file_id, line_no, user_id, item_id, rating)``.
    """
    sel = first_uploads(lines, RATINGS_PREFIX)
    body = strip_one_cr("line")
    f = F.transform(F.split(body, ",", -1), lambda x: F.trim(x))
    p = sel.select("file_id", "line_no", body.alias("body"), f.alias("_f"))
    u, i, r = (F.get(F.col("_f"), k) for k in range(3))
    keep = (
        (F.col("line_no") != 1)
        & (F.col("body") != "")
        & (F.size("_f") >= 3)
        & F.coalesce(_is_int(u) & _is_int(i) & _is_rating_text(r), F.lit(False))
    )
    return p.where(keep).select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        u.try_cast("bigint").alias("user_id"),
        i.try_cast("bigint").alias("item_id"),
        _rating_value(r).alias("rating"),
    )


def _field_value(c: Column) -> Column:
    """Value of a CSV field: quotes removed and doubled quotes halved when quoted."""
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(c.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(c)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Annotate movies-file lines with their parse.

    A field opening with a double quote runs to its closing quote and a
    doubled quote inside stands for one quote.  A line is valid when its
    quotes balance, it has exactly three fields, the first is an integer and
    the second (the title, kept exactly as unquoted) is non-empty; empty
    genres become null.
    """
    body = strip_one_cr("line")
    p = lines.select(*lines.columns, body.alias("body"))
    m = F.col("body").rlike(MOVIE_LINE_RE)
    raw = [F.regexp_extract("body", MOVIE_LINE_RE, k) for k in (1, 2, 3)]
    id_text, title, genres = (_field_value(x) for x in raw)
    id_text = F.trim(id_text)
    valid = (
        (F.col("line_no") != 1)
        & (F.col("body") != "")
        & F.coalesce(m & _is_int(id_text) & (title != ""), F.lit(False))
    )
    return p.select(
        *lines.columns,
        "body",
        (F.col("body") == "").alias("blank"),
        (F.col("line_no") == 1).alias("header"),
        valid.alias("valid"),
        F.when(m, id_text.try_cast("bigint")).alias("item_id"),
        F.when(m, title).alias("title"),
        F.when(m & (genres != ""), genres).alias("genres"),
    )


def ingest_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` for the first upload of each movies file.

    ``valid`` has ``(file_id, line_no, item_id, title, genres)``;
    ``quarantine`` has ``(file_id, line_no, line)`` for invalid non-blank lines.
    """
    p = parse_movie_lines(first_uploads(lines, MOVIES_PREFIX))
    valid = p.where("valid").select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), "item_id", "title", "genres"
    )
    bad = p.where(~F.col("valid") & ~F.col("blank") & ~F.col("header")).select("file_id", "line_no", "line")
    return valid, bad


def upload_validation_report(lines: DataFrame) -> DataFrame:
    """Per file: kind, re-upload flag, and counts of lines, blank, valid and invalid ones.

    ``invalid = lines - 1 - blank - valid``: everything but the header that is
    neither blank nor valid.  Every upload is checked, re-uploads included.
    """
    d = distinct_lines(lines)
    kind = (
        F.when(F.col("file_name").startswith(RATINGS_PREFIX), "ratings")
        .when(F.col("file_name").startswith(MOVIES_PREFIX), "movies")
    )
    cols = ["file_id", "file_name", "line_no", "blank", "valid"]
    r = parse_rating_lines(d.where(F.col("file_name").startswith(RATINGS_PREFIX))).select(*cols)
    m = parse_movie_lines(d.where(F.col("file_name").startswith(MOVIES_PREFIX))).select(*cols)
    per_file = (
        r.unionByName(m)
        .groupBy("file_id", "file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("blank"), 1)).alias("blank"),
            F.count(F.when(F.col("valid"), 1)).alias("valid"),
        )
    )
    first = lines.groupBy("file_name").agg(F.min("file_id").alias("_first"))
    return per_file.join(first, "file_name").select(
        "file_id",
        "file_name",
        kind.alias("kind"),
        (F.col("file_id") > F.col("_first")).alias("reupload"),
        "lines",
        "blank",
        "valid",
        (F.col("lines") - 1 - F.col("blank") - F.col("valid")).alias("invalid"),
    )
