"""JSON Lines user records: fixed-schema parsing, the integer mean age as a
SQL aggregate and as a column, and the name prefix as a SQL function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.udfs import register_int_mean, register_prefix_name
from clickscope.operators.aggregates import integer_mean
from clickscope.session import new_work_dir
from clickscope.sources.lines import accepted, parse_user_json as parse_user_lines, quarantine
from clickscope.sources.tables import read_table

_USERS_SQL = """
WITH users AS (
  SELECT file_path, line_no, value FROM user_json_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
"""

PARSE_USER_JSON_SQL = _USERS_SQL + """
SELECT file_path, line_no,
       CASE WHEN json_type(value, '$.username') = 'VARCHAR' THEN value ->> '$.username' END AS username,
       CASE WHEN json_type(value, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(value ->> '$.age' AS BIGINT) END AS age
FROM users
"""

USER_AGE_AVERAGE_SQL = """
WITH p AS (""" + PARSE_USER_JSON_SQL + """)
SELECT count(age)::BIGINT AS n,
       CASE WHEN count(age) = 0 THEN NULL
            ELSE (CASE WHEN sum(age) < 0 THEN -((-sum(age)) // count(age)) ELSE sum(age) // count(age) END)
       END::BIGINT AS avg_age
FROM p
"""

USER_NAME_PREFIX_SQL = """
WITH p AS (""" + PARSE_USER_JSON_SQL + """)
SELECT file_path, line_no, age, 'Name：' || username AS name FROM p
"""


def user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_json_lines")


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted(parse_user_lines(user_lines(spark, base_dir))).drop("value")


def parse_user_json(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Records with username and integer age; lines that are not JSON objects are quarantined."""
    parsed = parse_user_lines(user_lines(spark, base_dir))
    quarantine(parsed, ["file_path", "line_no"], quarantine_dir or new_work_dir(spark, "user-json-quarantine"))
    return accepted(parsed).select("file_path", "line_no", "username", "age")


def user_age_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of known ages and their mean truncated toward zero, computed
    through the registered SQL aggregate ``int_mean`` over per-partition partials."""
    register_int_mean(spark)
    users(spark, base_dir).createOrReplaceTempView("user_records")
    return spark.sql("""
        WITH parts AS (
          SELECT sum(age) AS s, count(age) AS c FROM user_records GROUP BY spark_partition_id()
        )
        SELECT n, avg_age FROM (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n FROM parts)
        LEFT JOIN (SELECT int_mean(s, c) AS avg_age FROM parts) ON true
    """)


def user_age_average_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same mean as a column expression over whole records."""
    recs = users(spark, base_dir).select(F.struct("username", "age").alias("user"))
    return recs.agg(F.count(F.col("user.age")).alias("n"), integer_mean(F.col("user.age")).alias("avg_age"))


def user_name_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted record with ``Name：`` prefixed to its username by the SQL function ``prefix_name``."""
    fn = register_prefix_name(spark)
    users(spark, base_dir).createOrReplaceTempView("user_records")
    return spark.sql(f"SELECT file_path, line_no, age, {fn}(username) AS name FROM user_records")
