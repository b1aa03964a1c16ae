"""Jobs that write the visit log out: user-bucketed layout, area-routed
partitions, a typed Parquet round trip, the de-duplicated table and the
late-row table.  Each writes under a fresh folder in the session's
checkpoint root (or a folder the caller gives) and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import day_of_text, is_click
from clickscope.session import new_work_dir
from clickscope.sources.tables import VISIT_COLUMNS, city_info, visit_actions

# Fixed routing rule of the area export: named areas to fixed partitions, the rest to the last one.
AREA_ROUTES = {"North Plain": 0, "South Coast": 1}
DEFAULT_ROUTE = 2

VISIT_DEDUP_SQL = "SELECT DISTINCT * FROM visit_actions"
VISIT_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM visit_actions"

AREA_ROUTED_EXPORT_SQL = """
SELECT c.area, CASE c.area WHEN 'North Plain' THEN 0 WHEN 'South Coast' THEN 1 ELSE 2 END::INTEGER AS partition,
       count(*)::BIGINT AS clicks
FROM visit_actions v JOIN city_info c ON v.city_id = c.city_id
WHERE v.click_product_id > -1 GROUP BY 1, 2
"""

LATE_VISIT_ROWS_SQL = """
SELECT date, substr(action_time, 1, 10) AS action_day,
       date_diff('day', CAST(substr(action_time, 1, 10) AS DATE), CAST(date AS DATE))::INTEGER AS days_late,
       count(*)::BIGINT AS rows
FROM visit_actions WHERE date > substr(action_time, 1, 10) GROUP BY 1, 2
"""

def hash_bucket(col: str, n: int) -> F.Column:
    """Deterministic bucket 0..n-1 of a column (nulls share one bucket)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def write_user_buckets(visits: DataFrame, path: str, n: int = 16) -> str:
    """Write the full rows as ``n`` partitions (folders ``bucket=i``) with each user in one.

    Rows are brought together by bucket first, so the number of files does not grow
    with the number of tasks. Spark splits large buckets, such as that of a user
    with a third of all rows, over several tasks."""
    bucketed = visits.withColumn("bucket", hash_bucket("user_id", n))
    bucketed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    return path


def visits_by_user_buckets(spark: SparkSession, base_dir: str, n: int = 16, out_dir: str | None = None) -> DataFrame:
    """Write the visit log in ``n`` user buckets and report each user's bucket and rows."""
    path = out_dir or new_work_dir(spark, "visits-by-user")
    write_user_buckets(visit_actions(spark, base_dir), path, n)
    back = spark.read.parquet(path)
    return back.groupBy("user_id", "bucket").agg(F.count(F.lit(1)).alias("rows")) \
        .select("user_id", F.col("bucket").cast("int"), "rows")


def route_area(area: F.Column) -> F.Column:
    expr = None
    for name, part in AREA_ROUTES.items():
        expr = F.when(area == name, F.lit(part)) if expr is None else expr.when(area == name, F.lit(part))
    return expr.otherwise(F.lit(DEFAULT_ROUTE)).cast("int")


def area_routed_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clicks into one folder per routed partition; report clicks per (partition, area)."""
    path = out_dir or new_work_dir(spark, "area-routed")
    c = visit_actions(spark, base_dir).where(is_click())
    joined = c.join(city_info(spark, base_dir).select("city_id", "area"), "city_id", "inner")
    routed = joined.withColumn("partition", route_area(F.col("area")))
    # Spark splits the rows of a large partition over several writers.
    routed.hint("rebalance", "partition").write.mode("overwrite").partitionBy("partition").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("area", "partition").agg(F.count(F.lit(1)).alias("clicks")) \
        .select("area", F.col("partition").cast("int"), "clicks")


def visit_parquet_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the visit log as typed Parquet in a new folder and read it back."""
    path = out_dir or new_work_dir(spark, "visits-parquet")
    visit_actions(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*VISIT_COLUMNS)


def visit_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the visit log without exact repeated rows (nulls equal) as a clean table."""
    path = out_dir or new_work_dir(spark, "visits-clean")
    visit_actions(spark, base_dir).dropDuplicates().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*VISIT_COLUMNS)


def late_visit_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rows logged on a later day than their action to a separate table and
    summarise them per (logged day, action day)."""
    path = out_dir or new_work_dir(spark, "visits-late")
    v = visit_actions(spark, base_dir).withColumn("action_day", day_of_text("action_time"))
    late = v.where(F.col("date") > F.col("action_day"))
    late.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("date", "action_day").agg(F.count(F.lit(1)).alias("rows")).select(
        "date", "action_day",
        F.datediff(F.try_to_date("date"), F.try_to_date("action_day")).cast("int").alias("days_late"),
        "rows")


def load_visit_catalog(spark: SparkSession, base_dir: str, database: str = "shop",
                       root: str | None = None) -> DataFrame:
    """Create the shop database, load visits, products and cities from
    tab-delimited files into catalog tables and read the visit table back."""
    from clickscope.sources.catalog import load_tables
    from clickscope.sources.tables import product_info
    location = root or new_work_dir(spark, "catalog")
    load_tables(spark, {
        "visit_actions": visit_actions(spark, base_dir),
        "product_info": product_info(spark, base_dir),
        "city_info": city_info(spark, base_dir),
    }, location, database)
    return spark.table(f"`{database}`.`visit_actions`").select(*VISIT_COLUMNS)
