"""Writers for clean tables, rankings and serving results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet.  ``append`` adds rows to a clean table; ``overwrite`` replaces a result.

    When partitioning by a column, a ``rebalance`` hint clusters rows by it so
    each task writes few files per partition value.  Unlike a plain
    ``repartition``, AQE may split a partition value that holds a large share
    of the rows (a hot day) over several tasks and merge small ones.
    """
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless comma-separated copy, in its own folder, never inside a Parquet table."""
    df.write.mode(mode).option("header", "false").csv(path)


def repartition_for_write(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over ``n`` write tasks; the rows themselves do not change."""
    return df.repartition(n)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", num_partitions: int = 8) -> None:
    """Append a result to a relational table.

    ``numPartitions`` caps concurrent connections so a large cluster cannot
    overwhelm the database; Spark coalesces to that many writers.
    """
    (df.write.mode(mode)
       .option("numPartitions", str(num_partitions))
       .option("batchsize", "10000")
       .jdbc(url, table, mode=mode, properties=properties))
