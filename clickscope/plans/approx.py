"""Approximate distinct counts, heavy hitters and percentiles of the visit log.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
register sketches merge map-side, so a category or day with a huge number of
rows costs a fixed-size sketch per task in the shuffle.  Percentiles use the
mergeable Greenwald-Khanna summaries of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import day_of_text, is_click, search_keyword
from clickscope.session import checkpoint_root
from clickscope.sources.tables import city_info, visit_actions

# Relative standard deviation of the HyperLogLog++ sketches: 1% keeps large
# estimates well inside a 5% error bound.  Groups whose estimate is below
# EXACT_BELOW are recounted exactly, because there a single hash collision is
# already a large relative error; such groups have few distinct values, so
# the exact recount shuffles little.
DISTINCT_RSD = 0.01
EXACT_BELOW = 100
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Distinct ``column`` values per group: a HyperLogLog++ estimate, made exact for small groups.

    The per-group estimates (one row per group) are checkpointed, so the input
    is scanned once more only when some group needs the exact recount."""
    checkpoint_root(df.sparkSession)
    est = df.groupBy(*keys).agg(F.approx_count_distinct(column, DISTINCT_RSD).alias("_est")).checkpoint()
    small = est.where(F.col("_est") < EXACT_BELOW).select(*keys)
    if small.limit(1).count() == 0:
        return est.select(*keys, F.col("_est").cast("bigint").alias(name))
    exact = df.join(small, keys, "left_semi").groupBy(*keys) \
        .agg(F.count_distinct(column).alias("_exact"))
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce("_exact", "_est").cast("bigint").alias(name))


def approx_distinct_users_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users who clicked each category."""
    c = visit_actions(spark, base_dir).where(
        is_click() & F.col("click_category_id").isNotNull() & F.col("user_id").isNotNull())
    return approx_distinct(c.select(F.col("click_category_id").alias("category_id"), "user_id"),
                           ["category_id"], "user_id", "users")


def approx_daily_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct visitors per (day, area); unknown cities under 'unknown'."""
    v = visit_actions(spark, base_dir).where(F.col("user_id").isNotNull()) \
        .select("user_id", "city_id", day_of_text("action_time").alias("day"))
    areas = city_info(spark, base_dir).select("city_id", "area")
    v = v.join(areas, "city_id", "left").withColumn("area", F.coalesce("area", F.lit("unknown")))
    return approx_distinct(v, ["day", "area"], "user_id", "visitors")


def approx_keyword_heavy_hitters(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Keywords making up at least ``share`` of all searches, with their counts.

    The total is one scalar job; counting per keyword is a partial
    aggregation whose shuffle holds one row per keyword and task.  The counts
    reported are exact, which is inside any error allowance."""
    k = visit_actions(spark, base_dir).select(search_keyword().alias("keyword")).where(F.col("keyword").isNotNull())
    total = k.count()
    counts = k.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))
    return counts.where(F.col("searches") >= F.lit(share * total))


def approx_session_length_percentiles(spark: SparkSession, base_dir: str,
                                      percentiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of the number of rows per session."""
    lengths = visit_actions(spark, base_dir).groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    ps = list(percentiles)
    est = lengths.agg(F.percentile_approx("n", ps, PERCENTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("v").alias("a"))
    return est.select(F.explode(pairs).alias("e")).select(
        F.col("e.p").cast("double").alias("percentile"), F.col("e.a").cast("bigint").alias("actions"))
