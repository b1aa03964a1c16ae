"""Web access log jobs: path extraction, typed parsing with quarantine, and
request counts by hour, client and path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import Fields, floor_to_seconds
from clickscope.operators.ranking import top_k
from clickscope.session import new_work_dir
from clickscope.sources.lines import ACCESS_LOG_SEPARATOR, accepted, parse_access, quarantine
from clickscope.sources.tables import read_table

ACCESS_LOG_PATHS_SQL = """
SELECT file_path, line_no, string_split(value, ' ')[7] AS path FROM access_log_lines
"""

ACCESS_LOG_HEAD_SQL = """
SELECT file_path, line_no, value FROM access_log_lines ORDER BY file_path, line_no LIMIT 10
"""

REQUESTS_SQL = """
WITH f AS (SELECT file_path, line_no, string_split(value, ' ') AS f FROM access_log_lines),
r AS (
  SELECT file_path, line_no, f[1] AS ip, f[6] AS method, f[7] AS path,
         try_strptime(f[4] || ' ' || f[5], '%d/%m/%Y:%H:%M:%S %z') AS request_time
  FROM f WHERE len(f) IN (7, 8) AND regexp_full_match(f[5], '[+-][0-9]{4}')
), requests AS (SELECT * FROM r WHERE request_time IS NOT NULL)
"""

HOURLY_ACCESS_COUNTS_SQL = REQUESTS_SQL + """
SELECT date_trunc('hour', request_time) AS hour, upper(method) AS method,
       count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS distinct_ips
FROM requests GROUP BY 1, 2
"""

TOP_CLIENT_IPS_SQL = REQUESTS_SQL + """
SELECT ip, count(*)::BIGINT AS requests, count(DISTINCT path)::BIGINT AS paths,
       row_number() OVER (ORDER BY count(*) DESC, ip)::INTEGER AS position
FROM requests GROUP BY ip ORDER BY position LIMIT 10
"""

PATH_METHOD_COUNTS_SQL = REQUESTS_SQL + """
SELECT path, upper(method) AS method, count(*)::BIGINT AS requests, min(request_time) AS first_seen
FROM requests GROUP BY 1, 2
"""


def access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log_lines")


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted(parse_access(access_lines(spark, base_dir))).drop("value")


def access_log_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request path (field 6) of every line; null for short lines."""
    lines = access_lines(spark, base_dir)
    fields = Fields("value", ACCESS_LOG_SEPARATOR).array
    return lines.select("file_path", "line_no", F.get(fields, 6).alias("path"))


def access_log_head(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines in (file, line) order."""
    return access_lines(spark, base_dir).orderBy("file_path", "line_no").limit(n) \
        .select("file_path", "line_no", "value")


def parse_access_log(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed request records; rejected lines are written to a quarantine folder."""
    parsed = parse_access(access_lines(spark, base_dir))
    quarantine(parsed, ["file_path", "line_no"], quarantine_dir or new_work_dir(spark, "access-quarantine"))
    return accepted(parsed).drop("value")


def hourly_access_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct client addresses per UTC hour and upper-cased method."""
    r = requests(spark, base_dir)
    return r.groupBy(floor_to_seconds(F.col("request_time"), 3600).alias("hour"),
                     F.upper("method").alias("method")) \
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"))


def top_client_ips(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses with most requests, with their distinct paths."""
    r = requests(spark, base_dir)
    counts = r.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("path").alias("paths"))
    return top_k(counts, [F.col("requests").desc(), F.col("ip").asc()], k) \
        .select("ip", "requests", "paths", F.col("position").cast("int"))


def path_method_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and first request time per (path, upper-cased method)."""
    r = requests(spark, base_dir)
    return r.groupBy("path", F.upper("method").alias("method")) \
        .agg(F.count(F.lit(1)).alias("requests"), F.min("request_time").alias("first_seen"))


PARSE_ACCESS_LOG_SQL = """
WITH f AS (SELECT file_path, line_no, string_split(value, ' ') AS f FROM access_log_lines),
r AS (
  SELECT file_path, line_no, f[1] AS ip, f[2] AS ident, f[3] AS "user",
         try_strptime(f[4] || ' ' || f[5], '%d/%m/%Y:%H:%M:%S %z') AS request_time,
         f[6] AS method, f[7] AS path, f[8] AS protocol
  FROM f WHERE len(f) IN (7, 8) AND regexp_full_match(f[5], '[+-][0-9]{4}')
)
SELECT * FROM r WHERE request_time IS NOT NULL
"""
