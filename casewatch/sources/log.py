"""Read the mixed JSON log as a batch or a stream, from files or Kafka.

Every source yields the same columns: ``seq`` (arrival order; the Kafka
offset), ``msg_key``, ``value`` (JSON text) and ``published_at``.  Kafka needs
the Spark Kafka connector on the classpath and is untested here because the
connector is not installed; a period's messages must share a topic partition
so that offsets order them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.schemas import MESSAGES


def read_events(spark: SparkSession, source: str, streaming: bool = False,
                file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log under ``source`` (Parquet files), as a batch or a stream."""
    if streaming:
        reader = spark.readStream.schema(MESSAGES).option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)
    return spark.read.schema(MESSAGES).option("pathGlobFilter", file_glob).parquet(source)


def read_events_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                      streaming: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """The log from a Kafka topic, with the offset as ``seq``.

    Offsets count within one partition; ``partition`` keeps them apart, and state
    versions remember how far each partition was applied.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("seq"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("published_at"), "partition")
