"""Where jobs keep intermediate and published tables.

Stored stages go to the shared folder the cluster names in
``spark.checkpoint.dir``: every executor can read it, so a lost executor's
work is recomputed from the stored stage rather than from the raw feeds.
Tables that are replaced in place (a current-state table, a merged serving
table) are published as numbered versions next to a small version log, so a
reader never sees a half-written table and a job can read the table it is
about to replace.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/newsgrid/{job}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    log = f"{root}/_versions"
    return spark.read.parquet(log) if exists(spark, log) else None


def current_version(spark: SparkSession, root: str) -> int:
    """Latest published version number of a table, 0 when none."""
    log = _versions(spark, root)
    if log is None:
        return 0
    latest = log.agg(F.max("version")).first()[0]
    return int(latest or 0)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest published version of a table, or None when nothing is published."""
    v = current_version(spark, root)
    return spark.read.parquet(f"{root}/v={v}") if v else None


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return it as stored.

    The data is fully written before the version log names it; a run that stops
    in between leaves an unnamed folder that the next run overwrites.
    """
    spark = df.sparkSession
    v = current_version(spark, root) + 1
    target = f"{root}/v={v}"
    df.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(f"{root}/_versions")
    return spark.read.parquet(target)
