"""One notice for every employee who resigns, with the employee's details as last known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions import field, fields
from keyedflow.plans import employees
from keyedflow.streaming.runner import read_batches, start_stream, write_batch
from keyedflow.streaming.snapshots import SnapshotTable

NOTICE_SCHEMA = "emp_id string, name string, role string, department string, resigned_at timestamp, notice_at timestamp"
# One row per employee: whether the notice was given and, until then, the record that it would show.
KNOWN_SCHEMA = """emp_id string, resigned_at timestamp, told boolean,
    record struct<arrived_at: timestamp, seq: bigint, name: string, role: string, department: string>"""


def _events(records: DataFrame, resignations: DataFrame) -> DataFrame:
    """Both feeds as rows of ``KNOWN_SCHEMA``."""
    parts = fields("record")
    record = F.struct("arrived_at", "seq", field(parts, 2).alias("name"), field(parts, 3).alias("role"), "department")
    never, untold = F.lit(None).cast("timestamp"), F.lit(False).alias("told")
    known = employees.keyed_records(records).select("emp_id", never.alias("resigned_at"), untold, record.alias("record"))
    gone = employees.resignation_ids(resignations).select("emp_id", F.col("arrived_at").alias("resigned_at"), untold)
    return known.unionByName(gone, allowMissingColumns=True)


def _merged(rows: DataFrame) -> DataFrame:
    """One row per employee, with ``due`` where a notice is to be given now.

    The record shown is the latest before the first resignation or else the first after it; a resignation comes before
    a record of the same time. All of it is smallest and largest values, so a busy id's rows shrink before the shuffle.
    """
    first = rows.groupBy("emp_id").agg(F.min("resigned_at").alias("first_at"))
    earlier = F.col("first_at").isNull() | (F.col("record.arrived_at") < F.col("first_at"))
    merged = rows.join(first, "emp_id").groupBy("emp_id").agg(
        F.min("first_at").alias("resigned_at"),
        F.max("told").alias("told"),
        F.coalesce(F.max(F.when(earlier, F.col("record"))), F.min(F.when(~earlier, F.col("record")))).alias("record"),
    )
    return merged.withColumn("due", ~F.col("told") & F.col("resigned_at").isNotNull() & F.col("record").isNotNull())


def resignation_notice_job(records: DataFrame, resignations: DataFrame, output: str, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Write one notice per resigned employee from streams of raw employee records and raw resignations.

    A resignation whose employee is unknown waits until a record arrives, however late. A notice never changes: later
    records and resignations of the employee are ignored. Both feeds must be delivered in step: what arrived by a given
    time in one of them comes in the same micro-batch as, or before, anything later in the other. ``state`` is the folder
    of the table of known employees, which is written anew in each micro-batch.
    """
    table = SnapshotTable(records.sparkSession, state, KNOWN_SCHEMA)

    def give(batch: DataFrame, batch_id: int) -> None:
        merged = _merged(table.before(batch_id).unionByName(batch)).persist()
        try:
            due = merged.filter("due").select("emp_id", "record.name", "record.role", "record.department", "resigned_at", F.greatest("resigned_at", "record.arrived_at").alias("notice_at"))
            write_batch(due, output, batch_id)
            told = F.col("told") | F.col("due")
            table.publish(merged.select("emp_id", "resigned_at", told.alias("told"), F.when(~told, F.col("record")).alias("record")), batch_id)
        finally:
            merged.unpersist()

    return start_stream(_events(records, resignations).writeStream.foreachBatch(give), checkpoint, **trigger)


def resignation_notices(spark: SparkSession, output: str) -> DataFrame:
    """All notices given so far."""
    return read_batches(spark, output, NOTICE_SCHEMA).drop("batch_id")


RESIGNATION_NOTICE_SQL = employees._RECORDS_SQL + """
, g AS (SELECT emp_id, min(arrived_at) AS resigned_at FROM q GROUP BY emp_id),
b AS (SELECT emp_id, max((e.arrived_at, e.seq)) AS at FROM g JOIN e USING (emp_id) WHERE e.arrived_at < resigned_at GROUP BY emp_id),
a AS (SELECT emp_id, min((e.arrived_at, e.seq)) AS at FROM g JOIN e USING (emp_id) WHERE e.arrived_at >= resigned_at GROUP BY emp_id)
SELECT g.emp_id, string_split(e.record, ',')[2] AS name, string_split(e.record, ',')[3] AS role, e.department, resigned_at,
       greatest(resigned_at, e.arrived_at) AS notice_at
FROM g LEFT JOIN b USING (emp_id) LEFT JOIN a USING (emp_id)
JOIN e ON e.emp_id = g.emp_id AND (e.arrived_at, e.seq) = coalesce(b.at, a.at)
"""
