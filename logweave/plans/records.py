"""Jobs that turn raw log records into typed rows and client visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import read_table, work_dir

# Fields of a log line as collectors write them.  Quoted text holds no double quote.
LINE_PATTERN = (
    r'\A(\S+) (\S+ \S+) (\S+ \S+) "[A-Z][a-z]{2} ([A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2}) UTC (\d{4})" '
    r'"([^"]*)" (\d{1,9}) (?:(\d{1,18})Bytes|-) "([^"]*)" "([^"]*)" (\S+)\z'
)
#: Longest time without a request inside one visit, in minutes.
VISIT_GAP_MINUTES = 30


def parse_lines(records: DataFrame, line: str = "log_line") -> DataFrame:
    """Typed fields of every log line, with ``readable`` false where the line is null or has another form."""
    def part(number: int):
        return F.regexp_extract(line, LINE_PATTERN, number)

    logged_at = F.try_to_timestamp(F.concat(part(5), F.lit(" "), part(4), F.lit(" +00:00")),
                                   F.lit("yyyy MMM dd HH:mm:ss xxx"))
    parsed = records.select(
        "rec_id", part(1).alias("client"), part(2).alias("log_name"), part(3).alias("user_name"),
        logged_at.alias("logged_at"), part(6).alias("request"), part(7).try_cast("int").alias("status"),
        F.coalesce(part(8).try_cast("bigint"), F.lit(0).cast("bigint")).alias("size"), part(9).alias("referer"),
        part(10).alias("agent"), F.nullif(part(11), F.lit("-")).alias("host"))
    return parsed.withColumn("readable", F.col("logged_at").isNotNull())


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered log record once into a typed table; returns its readable rows.

    The stored table is split by ``readable``, so the ids of unreadable lines stay beside the typed rows.
    """
    records = read_table(spark, folder, "access_records").select("rec_id", "log_line").dropDuplicates(["rec_id"])
    parsed = parse_lines(records)
    path = work_dir(spark, "typed-log")
    parsed.write.partitionBy("readable").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path).where("readable").drop("readable")


def visits(records: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Group ``(client, ts, bytes_out)`` into visits; a request exactly ``gap_minutes`` later continues one."""
    session = F.session_window("ts", f"{gap_minutes} minutes")
    return records.groupBy("client", session).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.sum("bytes_out").alias("bytes")).drop("session_window")


def client_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every client, the first field of a log line; redelivered records count once."""
    records = read_table(spark, folder, "access_records").select("rec_id", "ts", "log_line", "bytes_out")
    return visits(records.where(F.instr("log_line", " ") > 1).dropDuplicates(["rec_id"])
                  .select(F.substring_index("log_line", " ", 1).alias("client"), "ts", "bytes_out"))
