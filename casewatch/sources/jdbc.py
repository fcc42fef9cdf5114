"""Export the current reminder rows into the service's relational table.

The relational table keeps one row per period under these column names (the
service's own schema, after its person-level id column was dropped):
``fnr, organisasjonsnummer, vedtaksperiode_id, skal_reberegnes, tilstand,
opprettet, endringstidspunkt, endringstidspunkt_nanos,
neste_paminnelsetidspunkt, antall_ganger_paminnet, data``.

Rows are written to a staging table that belongs to the export (truncated and
refilled by Spark's JDBC writer: parallel, one connection per partition,
batched inserts), then moved into the target with a single
``INSERT ... ON CONFLICT (vedtaksperiode_id) DO UPDATE`` run in the database,
so rows are replaced by period id and untouched periods stay.
Needs a JDBC driver on the classpath; untested here because none is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIONAL_COLUMNS = [
    "fnr", "organisasjonsnummer", "vedtaksperiode_id", "skal_reberegnes", "tilstand",
    "opprettet", "endringstidspunkt", "endringstidspunkt_nanos",
    "neste_paminnelsetidspunkt", "antall_ganger_paminnet", "data",
]


def relational_rows(state: DataFrame) -> DataFrame:
    """The reminder rows in the relational table's layout."""
    return state.select(
        F.col("person_id").alias("fnr"),
        F.col("org_id").alias("organisasjonsnummer"),
        F.col("period_id").alias("vedtaksperiode_id"),
        F.coalesce(F.col("recompute"), F.lit(False)).alias("skal_reberegnes"),
        F.col("state").alias("tilstand"),
        F.col("created_at").alias("opprettet"),
        F.col("changed_at").alias("endringstidspunkt"),
        F.col("changed_at_nanos").alias("endringstidspunkt_nanos"),
        F.col("next_due").alias("neste_paminnelsetidspunkt"),
        F.col("reminder_count").alias("antall_ganger_paminnet"),
        F.col("payload").alias("data"))


def upsert_statement(target: str, staging: str) -> str:
    cols = ", ".join(RELATIONAL_COLUMNS)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in RELATIONAL_COLUMNS
                        if c != "vedtaksperiode_id")
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT (vedtaksperiode_id) DO UPDATE SET {updates}")


def export_state_jdbc(state: DataFrame, url: str, target: str = "paminnelse",
                      properties: dict[str, str] | None = None,
                      staging: str = "paminnelse_staging", partitions: int = 16) -> None:
    """Replace the target's rows by period id with ``state``'s rows."""
    props = dict(properties or {})
    rows = relational_rows(state).repartition(partitions)
    (rows.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", staging)
     .option("truncate", "true").options(**props).save())
    spark = state.sparkSession
    manager = spark._jvm.java.sql.DriverManager
    java_props = spark._jvm.java.util.Properties()
    for key, value in props.items():
        java_props.setProperty(key, value)
    connection = manager.getConnection(url, java_props)
    try:
        statement = connection.createStatement()
        statement.executeUpdate(upsert_statement(target, staging))
        statement.close()
    finally:
        connection.close()


def read_state_jdbc(spark, url: str, table: str = "paminnelse",
                    properties: dict[str, str] | None = None, partitions: int = 16):
    """Import the relational reminder table as reminder rows.

    The read is split into ``partitions`` ranges of the table's numeric ``id``
    column so several connections read in parallel.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**(properties or {})))
    bounds = (reader.option("dbtable", f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b")
              .load().first())
    rows = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {}))
            .option("partitionColumn", "id").option("lowerBound", bounds[0] or 0)
            .option("upperBound", (bounds[1] or 0) + 1).option("numPartitions", partitions)
            .load())
    return rows.select(
        F.col("vedtaksperiode_id").alias("period_id"), F.col("fnr").alias("person_id"),
        F.col("organisasjonsnummer").alias("org_id"), F.col("tilstand").alias("state"),
        F.col("endringstidspunkt").cast("timestamp_ntz").alias("changed_at"),
        F.col("endringstidspunkt_nanos").cast("bigint").alias("changed_at_nanos"),
        F.col("neste_paminnelsetidspunkt").cast("timestamp_ntz").alias("next_due"),
        F.col("antall_ganger_paminnet").cast("int").alias("reminder_count"),
        F.lit(None).cast("timestamp_ntz").alias("last_reminded_at"),
        F.col("skal_reberegnes").alias("recompute"),
        F.col("data").cast("string").alias("payload"),
        F.col("opprettet").cast("timestamp").alias("created_at"))
