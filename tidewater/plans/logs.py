"""Web access-log and application-log analytics.

Access-log lines are in combined log format.  The field reports follow the
simple convention of splitting a line on every single space and taking tokens
0 (client address), 6 (endpoint) and 8 (status); the typed parser matches the
whole line and quarantines what does not fit.  Application-log lines are
``yyyy-MM-dd HH:mm:ss LEVEL [service] message`` with legacy ``LEVEL: message``
lines mixed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text as T
from tidewater.functions.times import utc_floor
from tidewater.operators.sketches import heavy_hitters
from tidewater.sources.store import TableStore
from tidewater.sources.tables import read_table
from tidewater.workspace import cut_lineage, input_tag

# Combined log format, matched as a whole line.
ACCESS_LINE_PATTERN = (
    r'^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} \+0000)\] '
    r'"([^ ]+) ([^ ]+) ([^ ]+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$'
)
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def access_fields(lines: DataFrame) -> DataFrame:
    tokens = T.space_tokens("line")
    return lines.select(
        T.token(tokens, 0).alias("ip"),
        T.token(tokens, 6).alias("endpoint"),
        T.token(tokens, 8).alias("http_status"),
    )


def access_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address, endpoint and status text of every access-log line."""
    return access_fields(read_table(spark, data_dir, "access_log"))


def access_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per address, per endpoint and per status, as one long table.

    One scan: each line is unpivoted into three (report, value) rows and a
    single aggregation counts them, with partial aggregation before the
    shuffle.
    """
    fields = access_fields(read_table(spark, data_dir, "access_log"))
    long = fields.select(
        F.explode(
            F.array(
                F.struct(F.lit("ip").alias("report"), F.col("ip").alias("value")),
                F.struct(F.lit("endpoint").alias("report"), F.col("endpoint").alias("value")),
                F.struct(F.lit("status").alias("report"), F.col("http_status").alias("value")),
            )
        ).alias("r")
    ).select("r.report", "r.value")
    return long.groupBy("report", "value").agg(F.count(F.lit(1)).alias("requests"))


def successful_requests_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 requests per endpoint."""
    fields = access_fields(read_table(spark, data_dir, "access_log"))
    return (
        fields.where(F.col("http_status") == "200")
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields; ``reason`` is NULL for a
    well-formed line.  A line whose time doesn't exist or whose byte count is
    beyond BIGINT is malformed too; no line stops the job."""
    line = F.col("line")
    ok = line.rlike(ACCESS_LINE_PATTERN)

    def g(i):
        return F.regexp_extract(line, ACCESS_LINE_PATTERN, i)

    fields = lines.select(
        "line",
        g(1).alias("ip"),
        F.try_to_timestamp(g(2), F.lit(ACCESS_TIME_FORMAT)).alias("ts"),
        g(3).alias("method"),
        g(4).alias("path"),
        g(6).try_cast("int").alias("status"),
        g(7).try_cast("bigint").alias("bytes"),
        g(9).alias("agent"),
        F.when(line == "", F.lit("empty line"))
        .when(~ok & ~line.contains('"'), F.lit("no request part"))
        .when(~ok, F.lit("does not match the combined log format"))
        .when((g(7) != "-") & g(7).try_cast("bigint").isNull(), F.lit("byte count out of range"))
        .alias("reason"),
    )
    reason = F.coalesce("reason", F.when(F.col("ts").isNull(), F.lit("no such time")))
    return fields.select("line", *[F.when(reason.isNull(), F.col(c)).alias(c) for c in PARSED_COLUMNS], reason.alias("reason"))


PARSED_COLUMNS = ["ip", "ts", "method", "path", "status", "bytes", "agent"]


def parsed_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_access_lines(read_table(spark, data_dir, "access_log"))
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def access_log_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access-log records.  Malformed lines are left out and published,
    with their reason, as the table ``access_log_quarantine``.

    Lines are parsed once; both tables come from the kept parse."""
    parsed = cut_lineage(parse_access_lines(read_table(spark, data_dir, "access_log")))
    log_store(spark, data_dir).publish("access_log_quarantine", parsed.where("reason is not null").select("line", "reason"))
    return parsed.where("reason is null").select(*PARSED_COLUMNS)


def log_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Namespace of the tables published from the logs of one input location."""
    return TableStore(spark, f"logs_{input_tag(data_dir)}")


def access_hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors and crawler requests per UTC hour."""
    parsed = parsed_access_log(spark, data_dir)
    hourly = parsed.groupBy(utc_floor("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if(F.lower("agent").contains("bot")).alias("crawler_requests"),
    )
    return hourly.withColumn("error_share", F.col("server_errors") / F.col("requests"))


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all requests, from one
    bounded-memory pass (a mergeable frequent-items summary per task)."""
    ips = access_fields(read_table(spark, data_dir, "access_log")).select(F.col("ip").alias("item"))
    found = heavy_hitters(ips, "item", share=share, max_error=share / 20)
    return found.select(F.col("item").alias("ip"), F.col("count").alias("requests"))


APP_LINE_HEAD = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+(\S+)"


def dated_errors(lines: DataFrame) -> DataFrame:
    """``ts`` and ``level`` (upper case) of the ERROR and FATAL lines that begin
    with a time, which is UTC."""
    line = F.col("line")
    parsed = lines.where(line.rlike(APP_LINE_HEAD)).select(
        F.try_to_timestamp(F.concat(F.regexp_extract(line, APP_LINE_HEAD, 1), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")).alias("ts"),
        F.upper(F.regexp_extract(line, APP_LINE_HEAD, 2)).alias("level"),
    )
    return parsed.where(F.col("level").isin("ERROR", "FATAL") & F.col("ts").isNotNull())


def app_log_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level token (token 2, case kept; NULL when missing)."""
    tokens = T.whitespace_tokens("line")
    return (
        read_table(spark, data_dir, "app_log")
        .select(T.token(tokens, 2).alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def app_log_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR lines and their messages (tokens 3 onward)."""
    tokens = T.whitespace_tokens("line")
    lines = read_table(spark, data_dir, "app_log")
    return lines.where(T.token(tokens, 2) == "ERROR").select("line", T.tokens_from(tokens, 3).alias("message"))


def legacy_error_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased tokens, with positions, of lines starting with 'ERROR:'."""
    tokens = T.whitespace_tokens("line")
    lines = read_table(spark, data_dir, "app_log")
    return (
        lines.where(T.token(tokens, 0) == "ERROR:")
        .select(F.posexplode(tokens).alias("position", "word"))
        .select(F.upper("word").alias("word"), F.col("position").cast("int").alias("position"))
    )
