"""Read the raw layer from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobpulse.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables whose rows carry whole JSON documents; parsing them is the CPU-heavy step.
PAYLOAD_TABLES = ("ft_raw_postings", "az_raw_postings", "landed_pages")


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned scan over the cluster's cores before CPU-heavy work.

    A large table is read as many splits and is returned unchanged (no
    shuffle); a table stored as a few big row groups would otherwise be parsed
    by one task per file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filters reach the scan)."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))
    return spread(df) if name in PAYLOAD_TABLES else df


@dataclass(frozen=True)
class RawTables:
    """The raw layer of one deployment: ledger, request log, feed rows and configuration."""

    load_batches: DataFrame
    api_requests: DataFrame
    ft_raw_postings: DataFrame
    az_raw_postings: DataFrame
    skill_dictionary: DataFrame | None = None
    search_configs: DataFrame | None = None
    landed_pages: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "RawTables":
        """Read every raw table. All instants are UTC: the session time zone is pinned to UTC,
        so text times without an offset and date cut-offs mean the same on every cluster."""
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return cls(**{n: read_table(spark, base, n) for n in TABLE_SCHEMAS})
