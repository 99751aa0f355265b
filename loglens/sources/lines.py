"""Readers for raw log lines: text files as written by a web server, and landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Schema of a landed-lines table: one row per line of a delivered log file.
LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

HOST_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("labeled_at", T.TimestampNTZType()),
        T.StructField("labeler", T.StringType()),
    ]
)

STATUS_CODES_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType()), T.StructField("reason", T.StringType())]
)


def read_log_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str = "\n", partitions: int | None = None
) -> DataFrame:
    """One row per line of the given text files, as ``value STRING``.

    Directories, globs, lists of paths and compressed files (gzip, bzip2, ...)
    are read by Spark's text source. Lines end at ``line_sep`` only, so a
    carriage return before it stays part of the line, exactly as written;
    blank lines are kept. Bytes that are not UTF-8 become U+FFFD. A gzip file is
    read by one task; ``partitions`` deals the lines out to that many.
    """
    if isinstance(paths, str):
        paths = [paths]
    return _dealt(spark.read.option("lineSep", line_sep).text(list(paths)), partitions)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table, with a fixed schema when one is given (no inference from the files)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_landed_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """A landed-lines table (file, line_no, landed_at, value) with its fixed schema.

    ``partitions`` deals the rows out to that many tasks; it only pays for a
    table of few, large row groups.
    """
    return _dealt(read_table(spark, path, LANDED_LINES_SCHEMA), partitions)


def _dealt(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions) if partitions else df


def lines_of(landed: DataFrame) -> DataFrame:
    """The raw-line view of a landed table: just ``value``, one row per stored line."""
    return landed.select("value")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"

