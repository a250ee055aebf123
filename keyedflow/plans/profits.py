"""Jobs over the comma-separated profit feed ``profit_feed``: parsing, validation, per-month summaries, running
reductions in arrival order and arrival-time sessions.

A line is ``month,product,category,note,profit``. One trailing carriage return is dropped, fields 1 to 3 are kept
exactly as sent, field 4 and later ones are ignored and field 5 must be a signed 32-bit integer once trimmed of
spaces. Rows sharing ``seq`` are one delivery. Arrival order is ``(arrived_at, seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import drop_trailing_cr, field, fields, strict_int
from keyedflow.operators.dedup import one_per_key
from keyedflow.operators.running import r_count, r_first, r_max, r_min, r_sum, running, time_bucket
from keyedflow.operators.sessions import session_bounds
from keyedflow.session import fresh_dir
from keyedflow.sinks.text import delimited_line, file_row_counts, write_chunked
from keyedflow.sources.tables import read_table

ARRIVAL = ["arrived_at", "seq"]
ARRIVAL_BUCKET_SECONDS = 60.0


def arrival_bucket() -> Column:
    return time_bucket("arrived_at", ARRIVAL_BUCKET_SECONDS)


# ----------------------------------------------------------------------------------------------- parsing


def with_fields(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Deliveries with the split fields (``__f``) and the parsed profit (null when invalid). ``dedup=False`` is
    for input already reduced to one row per delivery (a stream deduplicates under its watermark instead)."""
    d = one_per_key(feed, ["seq"]) if dedup else feed
    clean = drop_trailing_cr("line")
    return d.withColumn("__clean", clean).withColumn("__f", fields("__clean")).withColumn(
        "profit", F.when(F.size("__f") >= 5, strict_int(field(F.col("__f"), 5), 32))
    )


def outcome() -> Column:
    """First reason a delivery is invalid, or 'valid' (on columns of :func:`with_fields`)."""
    return (
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(F.col("__clean") == "", F.lit("empty"))
        .when(F.size("__f") < 5, F.lit("short"))
        .when(F.col("profit").isNull(), F.lit("bad_profit"))
        .otherwise(F.lit("valid"))
    )


def parse(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid deliveries: seq, arrived_at, month, product, category, profit."""
    f = with_fields(feed, dedup).filter(F.col("profit").isNotNull())
    return f.select(
        "seq",
        "arrived_at",
        field(F.col("__f"), 1).alias("month"),
        field(F.col("__f"), 2).alias("product"),
        field(F.col("__f"), 3).alias("category"),
        "profit",
    )


def quarantine(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Invalid deliveries with seq, arrival, raw line and reason."""
    f = with_fields(feed, dedup).withColumn("reason", outcome())
    return f.filter(F.col("reason") != "valid").select("seq", "arrived_at", "line", "reason")


def profit_line_parse(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed valid records (seq, arrived_at, month, product, category, profit), with invalid deliveries set aside.

    One pass: every delivery is written once to ``output_path`` (a new folder under the checkpoint root when not
    given), partitioned by ``outcome`` - 'valid' or the first reason it is invalid - with its raw line, so the
    quarantine is the table's other partitions. The valid rows are read back from the 'valid' partition. A bad
    line never fails the job."""
    path = output_path or fresh_dir(spark, "profit_parsed")
    f = with_fields(read_table(spark, data_dir, "profit_feed")).withColumn("outcome", outcome())
    f = f.select(
        "seq",
        "arrived_at",
        "line",
        field(F.col("__f"), 1).alias("month"),
        field(F.col("__f"), 2).alias("product"),
        field(F.col("__f"), 3).alias("category"),
        "profit",
        "outcome",
    )
    f.write.mode("overwrite").partitionBy("outcome").parquet(path)
    parsed = spark.read.schema(f.schema).parquet(path)
    return parsed.filter(F.col("outcome") == "valid").select(
        "seq", "arrived_at", "month", "product", "category", "profit"
    )


_PARSED_SQL = """
WITH d AS (SELECT DISTINCT * FROM profit_feed),
s AS (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM d),
p AS (SELECT seq, arrived_at, f[1] AS month, f[2] AS product, f[3] AS category,
             CASE WHEN len(f) >= 5 AND regexp_full_match(trim(f[5]), '-?[0-9]+')
                  THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS profit FROM s),
v AS (SELECT * FROM p WHERE profit IS NOT NULL)
"""

PROFIT_LINE_PARSE_SQL = _PARSED_SQL + "SELECT seq, arrived_at, month, product, category, profit FROM v"


def profit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid profit deliveries: seq, arrived_at, the raw line and the first reason it is invalid."""
    return quarantine(read_table(spark, data_dir, "profit_feed"))


def line_validation(feed: DataFrame) -> DataFrame:
    f = with_fields(feed).withColumn("outcome", outcome())
    month = F.when(F.col("__clean").contains(","), field(F.col("__f"), 1))
    return f.groupBy(month.alias("month"), "outcome").agg(F.count(F.lit(1)).alias("deliveries"))


def profit_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per month and outcome (valid, or the first reason they are not)."""
    return line_validation(read_table(spark, data_dir, "profit_feed"))


PROFIT_LINE_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM profit_feed),
s AS (SELECT *, regexp_replace(line, '\\r$', '') AS c FROM d),
f AS (SELECT *, string_split(c, ',') AS f FROM s),
o AS (SELECT CASE WHEN contains(c, ',') THEN f[1] END AS month,
             CASE WHEN line IS NULL THEN 'null'
                  WHEN c = '' THEN 'empty'
                  WHEN len(f) < 5 THEN 'short'
                  WHEN NOT regexp_full_match(trim(f[5]), '-?[0-9]+') OR TRY_CAST(trim(f[5]) AS INTEGER) IS NULL
                    THEN 'bad_profit'
                  ELSE 'valid' END AS outcome FROM f)
SELECT month, outcome, count(*) AS deliveries FROM o GROUP BY month, outcome
"""

PROFIT_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM profit_feed),
s AS (SELECT *, regexp_replace(line, '\\r$', '') AS c FROM d),
f AS (SELECT *, string_split(c, ',') AS f FROM s),
o AS (SELECT seq, arrived_at, line,
             CASE WHEN line IS NULL THEN 'null'
                  WHEN c = '' THEN 'empty'
                  WHEN len(f) < 5 THEN 'short'
                  WHEN NOT regexp_full_match(trim(f[5]), '-?[0-9]+') OR TRY_CAST(trim(f[5]) AS INTEGER) IS NULL
                    THEN 'bad_profit'
                  ELSE 'valid' END AS reason FROM f)
SELECT seq, arrived_at, line, reason FROM o WHERE reason <> 'valid'
"""


# ------------------------------------------------------------------------------------------- summaries


def monthly_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: count, sum, average, minimum and maximum profit of valid records."""
    rows = parse(read_table(spark, data_dir, "profit_feed"))
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("profit").alias("profit_sum"),
        F.min("profit").alias("min_profit"),
        F.max("profit").alias("max_profit"),
    )
    return agg.select(
        "month",
        "row_count",
        "profit_sum",
        (F.col("profit_sum") / F.col("row_count")).alias("avg_profit"),
        "min_profit",
        "max_profit",
    )


MONTHLY_PROFIT_SUMMARY_SQL = _PARSED_SQL + """
SELECT month, count(*) AS row_count, CAST(sum(profit) AS BIGINT) AS profit_sum, sum(profit) / count(*) AS avg_profit,
       min(profit) AS min_profit, max(profit) AS max_profit
FROM v GROUP BY month
"""


def month_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and category: valid records, profit sum and distinct products."""
    rows = parse(read_table(spark, data_dir, "profit_feed"))
    return rows.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("profit").alias("profit_sum"),
        F.count_distinct("product").alias("products"),
    )


MONTH_CATEGORY_PROFIT_SQL = _PARSED_SQL + """
SELECT month, category, count(*) AS row_count, CAST(sum(profit) AS BIGINT) AS profit_sum,
       count(DISTINCT product) AS products
FROM v GROUP BY month, category
"""


# ------------------------------------------------------------------------------------ running, by month


def running_reduction(rows: DataFrame, copies_of: str | None = None) -> DataFrame:
    """Per month in arrival order: first product and category, running profit sum and record count."""
    first = r_first(F.struct("product", "category"), ARRIVAL)
    out = running(
        rows,
        ["month"],
        ARRIVAL,
        {"__first": first, "profit_sum": r_sum(F.col("profit").cast("bigint")), "row_count": r_count()},
        bucket=arrival_bucket(),
        copies_of=copies_of,
    )
    return out.select(
        "seq",
        "month",
        F.col("__first.v.product").alias("product"),
        F.col("__first.v.category").alias("category"),
        "profit_sum",
        "row_count",
        "arrived_at",
    )


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every valid record, its month's running reduction."""
    rows = parse(read_table(spark, data_dir, "profit_feed"), dedup=False)
    return running_reduction(rows, copies_of="seq").drop("arrived_at")


RUNNING_REDUCE_SQL = _PARSED_SQL + """
SELECT seq, month,
       first_value(product) OVER w AS product, first_value(category) OVER w AS category,
       CAST(sum(profit) OVER w AS BIGINT) AS profit_sum, count(*) OVER w AS row_count
FROM v WINDOW w AS (PARTITION BY month ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING)
"""


def running_average_of(rows: DataFrame, copies_of: str | None = None) -> DataFrame:
    out = running(
        rows,
        ["month"],
        ARRIVAL,
        {"s": r_sum(F.col("profit").cast("bigint")), "c": r_count()},
        bucket=arrival_bucket(),
        copies_of=copies_of,
    )
    return out.select("seq", "month", (F.col("s") / F.col("c")).alias("avg_profit"))


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every valid record, its month's average profit so far."""
    return running_average_of(parse(read_table(spark, data_dir, "profit_feed"), dedup=False), copies_of="seq")


RUNNING_AVERAGE_SQL = _PARSED_SQL + """
SELECT seq, month, sum(profit) OVER w / count(*) OVER w AS avg_profit
FROM v WINDOW w AS (PARTITION BY month ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING)
"""


def every_nth(rows: DataFrame, n: int = 5) -> DataFrame:
    """At every n-th valid record of a month: cumulative sum and count with the first product and category."""
    out = running_reduction(rows)
    return out.filter(F.col("row_count") % n == 0).select(
        "seq", "month", "product", "category", "profit_sum", "row_count"
    )


def running_min_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every valid record, the month's lowest and highest profit records so far (earlier arrival wins ties)."""
    rows = parse(read_table(spark, data_dir, "profit_feed"), dedup=False)
    neg_arrival = -F.unix_micros("arrived_at")
    lowest = F.struct(
        F.col("profit").alias("p"), F.col("arrived_at").alias("a"), F.col("seq").alias("s"), F.col("product").alias("v")
    )
    highest = F.struct(
        F.col("profit").alias("p"), neg_arrival.alias("a"), (-F.col("seq")).alias("s"), F.col("product").alias("v")
    )
    out = running(
        rows, ["month"], ARRIVAL, {"lo": r_min(lowest), "hi": r_max(highest)}, bucket=arrival_bucket(), copies_of="seq"
    )
    return out.select(
        "seq",
        "month",
        F.col("lo.s").alias("min_seq"),
        F.col("lo.v").alias("min_product"),
        F.col("lo.p").alias("min_profit"),
        (-F.col("hi.s")).alias("max_seq"),
        F.col("hi.v").alias("max_product"),
        F.col("hi.p").alias("max_profit"),
    )


RUNNING_MIN_MAX_BY_SQL = _PARSED_SQL + """
SELECT seq, month,
       (min(struct_pack(p := profit, a := arrived_at, s := seq, v := product)) OVER w).s AS min_seq,
       (min(struct_pack(p := profit, a := arrived_at, s := seq, v := product)) OVER w).v AS min_product,
       (min(struct_pack(p := profit, a := arrived_at, s := seq, v := product)) OVER w).p AS min_profit,
       -(max(struct_pack(p := profit, a := -epoch_us(arrived_at), s := -seq, v := product)) OVER w).s AS max_seq,
       (max(struct_pack(p := profit, a := -epoch_us(arrived_at), s := -seq, v := product)) OVER w).v AS max_product,
       (max(struct_pack(p := profit, a := -epoch_us(arrived_at), s := -seq, v := product)) OVER w).p AS max_profit
FROM v WINDOW w AS (PARTITION BY month ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING)
"""


# ----------------------------------------------------------------------------------------------- sessions


def arrival_session(spark: SparkSession, data_dir: str, gap_seconds: float = 3.0) -> DataFrame:
    """Sessions of valid records by arrival time over all months: a new one starts after a gap above
    ``gap_seconds``; each session's end is its last arrival plus the gap."""
    rows = parse(read_table(spark, data_dir, "profit_feed"), dedup=False)
    rows = rows.withColumn("__us", F.unix_micros("arrived_at"))
    gap_us = int(gap_seconds * 1_000_000)
    s = session_bounds(rows, [], "__us", gap_us, tiebreak=["seq"], bucket_width=60_000_000, copies_of="seq")
    agg = s.groupBy("session_ms").agg(
        F.max("__us").alias("last_us"),
        F.sum("profit").alias("profit_sum"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select(
        F.timestamp_micros("session_ms").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + gap_us).alias("session_end"),
        "profit_sum",
        "row_count",
    )


ARRIVAL_SESSION_SQL = _PARSED_SQL + """
, u AS (SELECT *, epoch_us(arrived_at) AS us FROM v),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (ORDER BY us, seq) <= 3000000 THEN 0 ELSE 1 END AS s FROM u),
n AS (SELECT *, sum(s) OVER (ORDER BY us, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 3000000) AS session_end,
       CAST(sum(profit) AS BIGINT) AS profit_sum, count(*) AS row_count
FROM n GROUP BY sid
"""


# ------------------------------------------------------------------------------------- arrival windows


def arrival_window_reduce(rows: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Per month and tumbling window of arrival time: first product and category, profit sum, record count."""
    first = F.min_by(F.struct("product", "category"), F.struct(*ARRIVAL))
    agg = rows.groupBy("month", F.window("arrived_at", size).alias("w")).agg(
        first.alias("first"), F.sum("profit").alias("profit_sum"), F.count(F.lit(1)).alias("row_count")
    )
    return agg.select(
        "month",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("first.product").alias("product"),
        F.col("first.category").alias("category"),
        "profit_sum",
        "row_count",
    )


def arrival_windows(spark: SparkSession, data_dir: str, size: str = "2 seconds") -> DataFrame:
    return arrival_window_reduce(parse(read_table(spark, data_dir, "profit_feed")), size)


ARRIVAL_WINDOWS_SQL = _PARSED_SQL + """
, u AS (SELECT *, epoch_us(arrived_at) AS us FROM v),
k AS (SELECT *, us - us % 2000000 AS ws FROM u)
SELECT month, make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
       arg_min(product, (arrived_at, seq)) AS product, arg_min(category, (arrived_at, seq)) AS category,
       CAST(sum(profit) AS BIGINT) AS profit_sum, count(*) AS row_count
FROM k GROUP BY month, ws
"""

EVERY_FIFTH_SQL = f"""
SELECT seq, month, product, category, profit_sum, row_count FROM ({RUNNING_REDUCE_SQL}) WHERE row_count % 5 = 0
"""


# ---------------------------------------------------------------------------------------- chunked sink


def chunked_sink(spark: SparkSession, data_dir: str, output_path: str | None = None, n: int = 1000) -> DataFrame:
    """Write valid records as comma-separated text files of at most ``n`` lines each (short last chunks
    included) and list the files written: file_path and row_count."""
    path = output_path or fresh_dir(spark, "chunked_sink")
    rows = parse(read_table(spark, data_dir, "profit_feed"))
    line = delimited_line(["seq", F.date_format("arrived_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), "month", "product",
                           "category", "profit"], ",")
    write_chunked(rows, line, path, n)
    return file_row_counts(spark, path)
