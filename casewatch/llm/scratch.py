"""Intermediate tables in the shared folder, which outlive lost executors and cut long plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from casewatch.plans.workspace import shared_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it from there."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
