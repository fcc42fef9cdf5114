"""The reminder service: consume the log, keep the rows, send what is due.

One ``foreachBatch`` function is the only writer of the reminder rows: it folds
the batch into the state, sends the reminders due at the batch's clock,
reschedules them and writes one state version.  The same batch updates the
persons table with the batch's activity and publishes reconciliation requests
for persons whose reconciliation is due.  The clock of a batch is the latest
arrival time in it as Oslo wall-clock time, so a replayed batch sends the
same messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators import persons as PER
from casewatch.operators.forecast import ntz_from_micros
from casewatch.operators import reminders as REM
from casewatch.operators.schedule import DEFAULT_SEED
from casewatch.plans.workspace import Workspace
from casewatch.sources.tables import read_table, table_path
from casewatch.streaming.jobs import _stream_of_table, maintain_state_stream

SERVICE_ZONE = "Europe/Oslo"
SERVICE_WRITER = "reminder-service"
DEFAULT_IDLE = dt.timedelta(days=30)


def batch_clock(batch: DataFrame, zone: str = SERVICE_ZONE) -> str | None:
    """The latest arrival instant of a batch as wall-clock text in ``zone``,
    whatever the session time zone."""
    utc_wall = ntz_from_micros(F.unix_micros(F.max("published_at")))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return batch.agg(F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]


def run_reminder_service(spark, tables_dir, workspace: Workspace | None = None,
                         idle: dt.timedelta = DEFAULT_IDLE, seed=DEFAULT_SEED,
                         available_now: bool = True) -> DataFrame:
    """Run the service over the landed log; returns the final reminder rows."""
    ws = workspace if workspace is not None else Workspace.fresh(spark, "service")
    policy = read_table(spark, tables_dir, "reminder_policy")
    persons = read_table(spark, tables_dir, "person_rows")
    if ws.persons.latest() is None:
        ws.persons.write(persons.select(PER.person_id_text(F.col("person_id")).alias("person_id"),
                                        "last_activity", "next_due"), version=0)

    def send_and_reconcile(current: DataFrame, batch: DataFrame, version: int) -> DataFrame:
        as_of = batch_clock(batch)
        if as_of is None:
            return current
        ws.outbound.write(REM.publish_reminders(current, policy, as_of), version)
        # Persons: fold the batch's activity in, then request due reconciliations.
        activity = (PER.person_activity(batch)
                    .filter(F.col("person_id").rlike(r"^[0-9]{11}$"))
                    .select("person_id", F.col("last_activity").alias("log_activity")))
        # A retried batch starts from the persons that its first attempt started from.
        earlier = ws.persons.written_by(SERVICE_WRITER, version)
        start = earlier["base"] if earlier else ws.persons.latest()["version"]
        previous = ws.persons.read(start)
        merged = (previous.join(activity, "person_id", "full")
                  .select("person_id",
                          F.greatest("last_activity", "log_activity").alias("last_activity"),
                          "next_due"))
        requests, updated = PER.request_person_reconciliation(merged, as_of, idle)
        ws.requests.write(PER.reconciliation_messages(requests), start + 1)
        ws.persons.write(updated, version=start + 1, batch_id=version, writer=SERVICE_WRITER)
        return REM.reminded_state(current, policy, as_of, seed)

    maintain_state_stream(_stream_of_table(spark, tables_dir, ws), None, policy, ws, seed,
                          available_now, after_fold=send_and_reconcile,
                          stored_path=table_path(tables_dir, "reminder_state"))
    return ws.state.read()
