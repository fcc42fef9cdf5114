"""Read the log and the stored tables with explicit schemas.

Parquet columns are matched by name against the declared schema, so an export
with extra or reordered columns reads the same; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.schemas import TABLE_SCHEMAS

# Setting with the least number of partitions for the message log.  A caller sets
# it where the log is one small file that a single task would parse alone.
SPREAD_CONF = "spark.casewatch.logPartitions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(messages: DataFrame) -> DataFrame:
    """The log in as many partitions as the session asks for."""
    wanted = int(messages.sparkSession.conf.get(SPREAD_CONF, "0"))
    return messages.repartition(wanted) if wanted else messages


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir/<name>.parquet``."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name == "messages" else df


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def read_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reminder_policy")


def read_reminder_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reminder_state")
