"""Lineage cuts for published layers.

A layer with several consumers, or one that consumers filter on derived
columns, is written once as Parquet under the shared checkpoint folder and read
back: its plan runs once, readers get column pruning and predicate pushdown on
the stored columns, and filters on its columns stay above it instead of being
copied into the scoring expressions below.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from jobpulse.session import checkpoint_root


def cut_lineage(df: DataFrame, name: str = "layer") -> DataFrame:
    """Write `df` under the session's checkpoint folder and return a reader of it."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
