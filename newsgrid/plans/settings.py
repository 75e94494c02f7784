"""Session settings sized for the input, for callers that build their own session.

The jobs themselves never change the caller's session; these are the values a
deployment would pass to ``SparkSession.builder.config`` (or spark-submit)
before running them over a large period of the feeds.
"""

from __future__ import annotations

import math

MIB = 1 << 20


def cluster_settings(input_bytes: int, total_cores: int, shuffle_target_mib: int = 256,
                     scan_split_mib: int = 256) -> dict[str, str]:
    """Settings for a batch run over ``input_bytes`` of feed data on ``total_cores`` cores.

    * Initial shuffle partitions aim at ``shuffle_target_mib`` per partition of the
      input (the widest shuffle, the mention-document join, moves about the input
      size), rounded up to whole waves of cores; AQE then coalesces small ones.
    * Scan splits of ``scan_split_mib`` keep each scan task's memory bounded.
    * AQE skew handling splits any shuffle partition five times the median and over
      ``shuffle_target_mib``, so a key holding a large share of rows is spread over
      several tasks instead of one.
    * Broadcasts stay limited to the explicit top-k rankings and to what AQE measures
      below 64 MiB at run time.
    * Streaming state (the seen-line set, running source counts) lives in RocksDB, so
      state larger than executor memory spills to local disk and is checkpointed
      incrementally.
    """
    partitions = max(total_cores, math.ceil(input_bytes / (shuffle_target_mib * MIB)))
    partitions = math.ceil(partitions / total_cores) * total_cores
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_target_mib * MIB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(shuffle_target_mib * MIB),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(scan_split_mib * MIB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
