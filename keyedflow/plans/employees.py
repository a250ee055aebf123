"""Jobs over the employee roster feed ``employee_records`` and the control feed ``resignations``.

An employee record is ``emp_id,name,role,department,dept_code``: one trailing carriage return is dropped, field 1
is the id and field 4 the department, both exact (case and spaces matter); records with fewer than 4 fields have
no department. A resignation's id is the text before its first comma (trailing carriage return dropped); empty
ids are ignored. Arrival order is ``(arrived_at, seq)``; at equal arrival time a resignation counts as earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions import before_first, drop_trailing_cr, field, fields
from keyedflow.operators.exclusion import exclude, exclude_as_of
from keyedflow.operators.running import r_count, running, time_bucket
from keyedflow.session import fresh_dir
from keyedflow.sources.tables import read_table
from keyedflow.streaming.runner import read_batches, write_batch

ARRIVAL = ["arrived_at", "seq"]
ARRIVAL_BUCKET_SECONDS = 60.0


def arrival_bucket() -> Column:
    return time_bucket("arrived_at", ARRIVAL_BUCKET_SECONDS)


# ----------------------------------------------------------------------------------------------- parsing


def keyed_records(records: DataFrame) -> DataFrame:
    """Records keyed by department: seq, arrived_at, department, emp_id, record (carriage return dropped)."""
    clean = drop_trailing_cr("record")
    f = records.withColumn("__r", clean).withColumn("__f", fields("__r"))
    return f.filter(F.size("__f") >= 4).select(
        "seq",
        "arrived_at",
        field(F.col("__f"), 4).alias("department"),
        field(F.col("__f"), 1).alias("emp_id"),
        F.col("__r").alias("record"),
    )


def resignation_ids(resignations: DataFrame) -> DataFrame:
    """One row per resignation with a non-empty id: seq, arrived_at, emp_id, record (as sent)."""
    rid = before_first(drop_trailing_cr("record"))
    return resignations.withColumn("emp_id", rid).filter(F.col("emp_id") != "").select(
        "seq", "arrived_at", "emp_id", "record"
    )


def department_key_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record keyed by its department field, keeping the whole record."""
    out = keyed_records(read_table(spark, data_dir, "employee_records"))
    return out.select("seq", "department", "emp_id", "record")


_RECORDS_SQL = """
WITH r AS (SELECT seq, arrived_at, regexp_replace(record, '\\r$', '') AS rec FROM employee_records),
k AS (SELECT seq, arrived_at, string_split(rec, ',') AS f, rec FROM r),
e AS (SELECT seq, arrived_at, f[4] AS department, f[1] AS emp_id, rec AS record FROM k WHERE len(f) >= 4),
x AS (SELECT seq, arrived_at, split_part(regexp_replace(record, '\\r$', ''), ',', 1) AS emp_id, record
      FROM resignations),
q AS (SELECT * FROM x WHERE emp_id <> '')
"""

DEPARTMENT_KEY_EXTRACT_SQL = _RECORDS_SQL + "SELECT seq, department, emp_id, record FROM e"


# --------------------------------------------------------------------------------------------- exclusion


def kept_fixed(records: DataFrame, resignations: DataFrame) -> DataFrame:
    return exclude(keyed_records(records), resignation_ids(resignations), "emp_id")


def exclude_fixed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose id is not on the resignation list at all (the whole list applies, whatever the times)."""
    kept = kept_fixed(read_table(spark, data_dir, "employee_records"), read_table(spark, data_dir, "resignations"))
    return kept.select("seq", "emp_id", "department")


EXCLUDE_FIXED_LIST_SQL = _RECORDS_SQL + """
SELECT seq, emp_id, department FROM e WHERE emp_id NOT IN (SELECT emp_id FROM q)
"""


def kept_as_of(records: DataFrame, resignations: DataFrame) -> DataFrame:
    return exclude_as_of(keyed_records(records), resignation_ids(resignations), "emp_id", "arrived_at")


def exclude_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records kept unless a resignation for their id arrived earlier (or at the same time)."""
    kept = kept_as_of(read_table(spark, data_dir, "employee_records"), read_table(spark, data_dir, "resignations"))
    return kept.select("seq", "emp_id", "department")


EXCLUDE_AS_OF_SQL = _RECORDS_SQL + """
, m AS (SELECT emp_id, min(arrived_at) AS first_at FROM q GROUP BY emp_id)
SELECT e.seq, e.emp_id, e.department FROM e LEFT JOIN m USING (emp_id)
WHERE m.first_at IS NULL OR m.first_at > e.arrived_at
"""


def department_counts_after_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records per department after applying the whole resignation list first."""
    kept = kept_fixed(read_table(spark, data_dir, "employee_records"), read_table(spark, data_dir, "resignations"))
    return kept.groupBy("department").agg(F.count(F.lit(1)).alias("count"))


DEPARTMENT_COUNTS_AFTER_EXCLUSION_SQL = _RECORDS_SQL + """
SELECT department, count(*) AS count FROM e WHERE emp_id NOT IN (SELECT emp_id FROM q) GROUP BY department
"""


def running_department_counts(kept: DataFrame) -> DataFrame:
    out = running(kept, ["department"], ARRIVAL, {"count": r_count()}, bucket=arrival_bucket())
    return out.select("seq", "department", "count")


def department_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record count per department in arrival order, resignations applied as of arrival."""
    kept = kept_as_of(read_table(spark, data_dir, "employee_records"), read_table(spark, data_dir, "resignations"))
    return running_department_counts(kept)


DEPARTMENT_RUNNING_COUNT_SQL = _RECORDS_SQL + """
, m AS (SELECT emp_id, min(arrived_at) AS first_at FROM q GROUP BY emp_id),
kept AS (SELECT e.* FROM e LEFT JOIN m USING (emp_id) WHERE m.first_at IS NULL OR m.first_at > e.arrived_at)
SELECT seq, department, count(*) OVER (PARTITION BY department ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING)
       AS count FROM kept
"""


def active_headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees per department (their latest record's) who never resigned."""
    recs = keyed_records(read_table(spark, data_dir, "employee_records"))
    latest = recs.groupBy("emp_id").agg(F.max_by("department", F.struct(*ARRIVAL)).alias("department"))
    active = exclude(latest, resignation_ids(read_table(spark, data_dir, "resignations")), "emp_id")
    return active.groupBy("department").agg(F.count(F.lit(1)).alias("employees"))


ACTIVE_HEADCOUNT_BY_DEPARTMENT_SQL = _RECORDS_SQL + """
, l AS (SELECT emp_id, arg_max(department, (arrived_at, seq)) AS department FROM e GROUP BY emp_id)
SELECT department, count(*) AS employees FROM l WHERE emp_id NOT IN (SELECT emp_id FROM q) GROUP BY department
"""


def headcount_changes(records: DataFrame, resignations: DataFrame) -> DataFrame:
    """(hour, department, change): employees that a department gains or loses by the end of an hour.

    Of an employee's records of one hour only the last counts. A first record adds one, a record with another department
    moves the employee, and the first resignation takes them away for good; records from that hour on change nothing.
    """
    hour = F.date_trunc("hour", "arrived_at").alias("hour")
    states = keyed_records(records).groupBy("emp_id", hour).agg(F.max_by("department", F.struct(*ARRIVAL)).alias("department"))
    left = resignation_ids(resignations).groupBy("emp_id").agg(F.min(F.date_trunc("hour", "arrived_at")).alias("left"))
    states = states.join(left, "emp_id", "left").filter(F.col("left").isNull() | (F.col("hour") < F.col("left")))
    by_employee = Window.partitionBy("emp_id").orderBy("hour")
    states = states.withColumns({"was": F.lag("department").over(by_employee), "next": F.lead("hour").over(by_employee)})
    moved = F.col("was").isNull() | (F.col("was") != F.col("department"))
    rows = F.array(
        F.when(moved, F.struct("hour", "department", F.lit(1).alias("change"))),
        F.when(moved & F.col("was").isNotNull(), F.struct("hour", F.col("was").alias("department"), F.lit(-1).alias("change"))),
        F.when(F.col("next").isNull() & F.col("left").isNotNull(), F.struct(F.col("left").alias("hour"), "department", F.lit(-1).alias("change"))),
    )
    changes = states.select(F.explode(F.array_compact(rows)).alias("c")).groupBy("c.hour", "c.department")
    return changes.agg(F.sum("c.change").alias("change"))


def headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees of each department at the end of every hour in which a record or a resignation arrives."""
    feeds = [read_table(spark, data_dir, name) for name in ("employee_records", "resignations")]
    changes = headcount_changes(*feeds)
    hours = feeds[0].select("arrived_at").union(feeds[1].select("arrived_at")).select(F.date_trunc("hour", "arrived_at").alias("hour")).distinct()
    # From here on there is one row for each hour and department at most.
    by_hour = Window.partitionBy("department").orderBy("hour")
    one_hour = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(F.lead("hour").over(by_hour), hours.agg(F.max("hour")).scalar() + one_hour) - one_hour
    levels = changes.select("department", F.sum("change").over(by_hour).alias("employees"), F.sequence("hour", until, one_hour).alias("hours"))
    levels = levels.filter("employees > 0").select(F.explode("hours").alias("hour"), "department", "employees")
    return levels.join(hours, "hour", "left_semi").select((F.col("hour") + one_hour).alias("hour_end"), "department", "employees")


HEADCOUNT_HISTORY_SQL = _RECORDS_SQL + """
, h AS (SELECT DISTINCT date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS hour_end
        FROM (SELECT arrived_at FROM employee_records UNION ALL SELECT arrived_at FROM resignations)),
l AS (SELECT hour_end, emp_id, arg_max(department, (arrived_at, seq)) AS department
      FROM h JOIN e ON e.arrived_at < hour_end GROUP BY hour_end, emp_id),
g AS (SELECT emp_id, min(arrived_at) AS gone_at FROM q GROUP BY emp_id)
SELECT hour_end, department, count(*) AS employees FROM l LEFT JOIN g USING (emp_id)
WHERE gone_at IS NULL OR gone_at >= hour_end GROUP BY hour_end, department
"""


def department_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department (exact text): records received, records excluded by the whole resignation list, and
    distinct employees resigned whose latest record is in that department."""
    recs = keyed_records(read_table(spark, data_dir, "employee_records"))
    ids = resignation_ids(read_table(spark, data_dir, "resignations")).select("emp_id").distinct()
    flagged = recs.join(ids.withColumn("resigned", F.lit(True)), "emp_id", "left").fillna(False, ["resigned"])
    per_record = flagged.groupBy("department").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("resigned").alias("excluded_records")
    )
    latest = flagged.groupBy("emp_id").agg(
        F.max_by(F.struct("department", "resigned"), F.struct(*ARRIVAL)).alias("l")
    )
    resigned = (
        latest.filter(F.col("l.resigned"))
        .groupBy(F.col("l.department").alias("department"))
        .agg(F.count(F.lit(1)).alias("resigned_employees"))
    )
    out = per_record.join(resigned, "department", "left").fillna(0, ["resigned_employees"])
    return out.select("department", "records", "excluded_records", "resigned_employees")


DEPARTMENT_TURNOVER_SQL = _RECORDS_SQL + """
, ids AS (SELECT DISTINCT emp_id FROM q),
f AS (SELECT e.*, e.emp_id IN (SELECT emp_id FROM ids) AS resigned FROM e),
per_dept AS (SELECT department, count(*) AS records, count(*) FILTER (WHERE resigned) AS excluded_records
             FROM f GROUP BY department),
l AS (SELECT emp_id, arg_max(department, (arrived_at, seq)) AS department, bool_or(resigned) AS resigned
      FROM f GROUP BY emp_id),
g AS (SELECT department, count(*) AS resigned_employees FROM l WHERE resigned GROUP BY department)
SELECT p.department, p.records, p.excluded_records, coalesce(g.resigned_employees, 0) AS resigned_employees
FROM per_dept p LEFT JOIN g ON p.department = g.department
"""


# ------------------------------------------------------------------------------------------- follow-ups


def repeated_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received more than once (compared after dropping one trailing carriage return)."""
    recs = read_table(spark, data_dir, "employee_records").withColumn("r", drop_trailing_cr("record"))
    agg = recs.filter(F.col("r") != "").groupBy("r").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return agg.filter(F.col("copies") >= 2).select(F.col("r").alias("record"), "copies", "first_seq", "last_seq")


REPEATED_EMPLOYEE_RECORDS_SQL = """
WITH r AS (SELECT seq, regexp_replace(record, '\\r$', '') AS record FROM employee_records)
SELECT record, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM r WHERE record <> '' GROUP BY record HAVING count(*) >= 2
"""


def unmatched_resignations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resignation ids that equal no employee id, with their number of resignation rows."""
    recs = read_table(spark, data_dir, "employee_records")
    emp_ids = recs.select(field(fields(drop_trailing_cr("record")), 1).alias("emp_id")).filter(
        F.col("emp_id") != ""
    )
    ids = resignation_ids(read_table(spark, data_dir, "resignations"))
    unmatched = exclude(ids, emp_ids, "emp_id")
    return unmatched.groupBy("emp_id").agg(F.count(F.lit(1)).alias("resignations"))


UNMATCHED_RESIGNATIONS_SQL = _RECORDS_SQL + """
, a AS (SELECT split_part(regexp_replace(record, '\\r$', ''), ',', 1) AS emp_id FROM employee_records)
SELECT emp_id, count(*) AS resignations FROM q
WHERE emp_id NOT IN (SELECT emp_id FROM a WHERE emp_id <> '') GROUP BY emp_id
"""


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Latest resignation per id in arrival order: emp_id, record, seq, arrived_at."""
    latest = rows.groupBy("emp_id").agg(
        F.max_by(F.struct("record", "seq", "arrived_at"), F.struct(*ARRIVAL)).alias("l")
    )
    return latest.select("emp_id", "l.record", "l.seq", "l.arrived_at")


def resignation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_id(resignation_ids(read_table(spark, data_dir, "resignations")))


RESIGNATION_LIST_UPSERT_SQL = _RECORDS_SQL + """
SELECT emp_id, arg_max(record, (arrived_at, seq)) AS record, arg_max(seq, (arrived_at, seq)) AS seq,
       arg_max(arrived_at, (arrived_at, seq)) AS arrived_at
FROM q GROUP BY emp_id
"""


RESIGNATION_LIST_SCHEMA = "emp_id string, record string, seq bigint, arrived_at timestamp"


def stored_list(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of a list kept by :func:`upsert_resignations`."""
    versions = read_batches(spark, table_path, RESIGNATION_LIST_SCHEMA)
    return versions.filter(versions.batch_id == versions.agg(F.max("batch_id")).scalar()).drop("batch_id")


def upsert_resignations(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw resignations into the stored list: an id's later resignation (in arrival order)
    replaces the earlier one, new ids are added. Version ``batch_id`` is built from version ``batch_id - 1``
    and written to its own folder, so a retried batch rewrites the same version. Usable as ``foreachBatch``."""
    earlier = read_batches(spark, table_path, RESIGNATION_LIST_SCHEMA, before=batch_id)
    if batch_id > 0:
        earlier = earlier.filter(earlier.batch_id == batch_id - 1)
    merged = latest_per_id(earlier.drop("batch_id").unionByName(resignation_ids(batch)))
    write_batch(merged, table_path, batch_id)


def resignation_list_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The resignation list keyed by employee id, merged into a stored table (a new one unless given): each call adds
    the next version, so ids of earlier calls stay."""
    path = table_path or fresh_dir(spark, "resignation_list")
    resignations = read_table(spark, data_dir, "resignations")
    latest = read_batches(spark, path, RESIGNATION_LIST_SCHEMA).agg(F.max("batch_id")).first()[0]
    upsert_resignations(spark, path, resignations, 0 if latest is None else latest + 1)
    return stored_list(spark, path)
