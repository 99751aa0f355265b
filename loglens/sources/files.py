"""Lands log files: every line with the name of its file, its number there and when the file was last changed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.lines import LANDED_LINES_SCHEMA, read_landed_lines


def plain_name(path: Column) -> Column:
    """A file's path without scheme, host and the ending that its compression gave it."""
    return F.regexp_replace(F.regexp_replace(path, r"\A[a-z][a-z0-9+.-]*:(//[^/]*)?", ""), r"\.(gz|bz2|zst|lz4|snappy|deflate)\z", "")


def _decoded(path: Column) -> Column:
    """A path from file metadata, where Spark writes special characters as in a URL; a plus stays one."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def number_lines(spark: SparkSession, paths: str | Sequence[str], name: Callable[[Column], Column] = plain_name) -> DataFrame:
    """All lines of the given files and folders as landed lines, numbered from 1 within their file.

    A line ends at a line feed, a carriage return, or both together. Spark reads a large file in pieces. A first
    pass counts the lines of each piece; in the second, a line's number is its place in its piece plus the
    lines of the file's earlier pieces. So no file has to pass through one task, and no line is moved. Both
    passes cut the files alike; should they have changed in between, the job fails and doesn't number wrongly.

    ``name`` makes the ``file`` column from a file's path. ``landed_at`` is in the session's time zone.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    piece = ["path", "start"]
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            _decoded(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_modification_time").alias("changed"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    pieces = lines.groupBy(*piece).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = "coalesce(sum(n) OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    pieces = pieces.select(*piece, "first", "n", F.expr(earlier).alias("before"))
    in_piece = F.col("place") - F.col("first")
    changed = F.raise_error(F.concat(F.lit("lines were added or removed while landing "), F.col("path"))).cast("bigint")
    line_no = F.when((in_piece >= 0) & (in_piece < F.col("n")), F.col("before") + in_piece + 1).otherwise(changed)
    return lines.join(pieces, piece, "left").select(
        name(F.col("path")).alias("file"), line_no.alias("line_no"), F.col("changed").cast("timestamp_ntz").alias("landed_at"), "value"
    )


def land_log_files(
    spark: SparkSession, paths: str | Sequence[str], table: str, name: Callable[[Column], Column] = plain_name
) -> DataFrame:
    """Add the lines of plain or compressed log files to a landed-lines table, from which all other jobs start."""
    number_lines(spark, paths, name).select(*LANDED_LINES_SCHEMA.names).write.mode("append").parquet(table)
    return read_landed_lines(spark, table)
