"""Loading the visit log delivery by delivery into a clean table kept by day.

A delivery is what was logged on one date. Most of it happened that day, some of it
earlier. Each delivery writes its own partition of every day that it touches, so
loading it again replaces what it wrote before, in any order and without reading
or rewriting the other deliveries of a day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import valid_day
from clickscope.session import new_work_dir
from clickscope.sources.tables import VISIT_COLUMNS, visit_actions

DAILY_VISIT_LOAD_SQL = r"""
WITH v AS (SELECT DISTINCT *, substr(action_time, 1, 10) AS action_day FROM visit_actions)
SELECT action_day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE date > action_day)::BIGINT AS late_rows,
       count(DISTINCT date)::BIGINT AS deliveries
FROM v WHERE regexp_full_match(action_day, '\d{4}-\d\d-\d\d') AND TRY_CAST(action_day AS DATE) IS NOT NULL
GROUP BY action_day
"""


def replace_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Write rows into the partitions that they belong to, replacing just those. Large ones are written by several tasks."""
    (rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def load_delivery(rows: DataFrame, table: str, quarantine: str) -> None:
    """Load the rows of one delivery. Repeated rows are kept once; rows without a valid day are set apart."""
    clean = rows.select(*VISIT_COLUMNS).distinct().withColumn("delivery", F.col("date"))
    day = valid_day("action_time")
    replace_partitions(clean.where(day.isNotNull()).withColumn("action_day", day), table, ["action_day", "delivery"])
    replace_partitions(clean.where(day.isNull()), quarantine, ["delivery"])


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """The clean table, with its ``action_day``. It exists once a delivery has been loaded."""
    return spark.read.parquet(table).withColumn("action_day", F.col("action_day").cast("string")).drop("delivery")


def daily_visit_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load all deliveries by date; per day the rows, how many of them were late, and the deliveries they came with."""
    root = root or new_work_dir(spark, "visits-by-day")
    table = os.path.join(root, "clean")
    visits = visit_actions(spark, base_dir)
    for row in visits.select("date").distinct().orderBy("date").collect():   # one row per date
        load_delivery(visits.where(F.col("date") == row["date"]), table, os.path.join(root, "quarantine"))
    return read_days(spark, table).groupBy("action_day").agg(
        F.count("*").alias("rows"), F.count_if(F.col("date") > F.col("action_day")).alias("late_rows"),
        F.count_distinct("date").alias("deliveries"))
