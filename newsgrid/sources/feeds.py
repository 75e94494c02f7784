"""Readers for the raw news feeds and for stored tables.

Feeds arrive either as delivered text files (one line per record, tab
separated, no header, no quoting) or as a table of ``(source_file, line)``
rows that a loader has already collected.  Both readers declare their
schema up front, so no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrid.functions.parsing import field, split_fields
from newsgrid.schemas import FEED_SCHEMA


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table (a file or a partitioned folder), optionally pruned to ``columns``."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A feed stored as Parquet rows of ``source_file`` and ``line``."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def delivered_files(folder: str, glob: str) -> str:
    """Path pattern for the delivered files of a folder whose names match ``glob``.

    A file may also be a folder of parts named ``source_file=<name>``, which is
    how Spark's text writer lays out lines partitioned by ``source_file``.
    """
    return f"{folder.rstrip('/')}/{{source_file=,}}{glob}"


def with_source_file(lines: DataFrame) -> DataFrame:
    """Text lines as ``(source_file, line)``; the name is that of the delivered file, not of its parts."""
    path = F.col("_metadata.file_path")
    file, parent = F.substring_index(path, "/", -1), F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    # Evaluated for every line, so without a regular expression, which would try each position of the path.
    name = F.substring_index(F.when(file.startswith("part-"), parent).otherwise(file), "=", -1)
    return lines.select(name.alias("source_file"), F.col("value").alias("line"))


def _text_lines(spark: SparkSession, path: str, **options) -> DataFrame | None:
    """Text lines under ``path``; None when it matches nothing or has partition folders beside its files."""
    try:
        return spark.read.text(path, lineSep="\n", **options)
    except PySparkException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "CONFLICTING_DIRECTORY_STRUCTURES"):
            raise
        return None


def read_feed_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Delivered feed files as ``(source_file, line)`` rows.

    ``glob`` keeps only file names that match it, for example
    ``2018*.mentions.csv`` for one period of one feed.  Lines are read whole,
    so a quote or a comma inside a field cannot shift later fields; splitting
    on tabs happens in the cleaning step.  Only a line feed ends a line.  A
    period without files gives no rows; a missing ``folder`` is an error.
    """
    files, lines = delivered_files(folder, glob), None
    if _text_lines(spark, f"{files}/*") is None:
        # Plain files only: one listing of the folder finds them all, where a pattern would list each match by itself.
        lines = _text_lines(spark, folder, pathGlobFilter=glob)
    if lines is None or lines.columns != ["value"]:
        lines = _text_lines(spark, files)
    if lines is None:
        lines = spark.read.text(folder, recursiveFileLookup=True).where("false")
    return with_source_file(lines)


def read_delimited(spark: SparkSession, folder: str, names: list[str], glob: str = "*") -> DataFrame:
    """Delivered headerless tab-separated files as text fields with the given names.

    Every line that is not empty gives one row, also one of spaces or tabs only.
    There is no quoting, so a field that starts with a double quote is kept
    whole.  Missing and empty fields are NULL and surplus ones are ignored.
    """
    lines = read_feed_files(spark, folder, glob).where(F.col("line") != "").select(split_fields("line").alias("f"))
    return lines.select(*(field(F.col("f"), i).alias(name) for i, name in enumerate(names)))


def period_glob(prefix: str, feed_suffix: str) -> str:
    """File-name pattern for one period of one feed, e.g. ``2018*.export.csv``."""
    return f"{prefix}*.{feed_suffix}.csv"
