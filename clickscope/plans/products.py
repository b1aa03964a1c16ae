"""Clicks of the visit log against the product and city dimensions:
regional product rankings with a city breakdown, click coverage and shares.

Clicks are pre-aggregated to (city_id, product_id) counts before they meet
the dimensions, so the joins see one row per pair instead of one per click,
and the dimensions are broadcast only after a bounded size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import is_click
from clickscope.operators.aggregates import int_div
from clickscope.operators.ranking import rank_at_most, share_of_group, top_n_per_group
from clickscope.sources.tables import city_info, product_info, visit_actions

OTHER_LABEL = "其他"  # label of the remainder share in a city remark ("other")

_CLICKS_BY_CITY_PRODUCT_SQL = """
WITH c AS (
  SELECT ci.area, p.product_name, ci.city_name, count(*) AS clicks
  FROM visit_actions v
  JOIN city_info ci ON v.city_id = ci.city_id
  JOIN product_info p ON v.click_product_id = p.product_id
  WHERE v.click_product_id > -1
  GROUP BY ci.area, p.product_name, ci.city_name
)
"""

AREA_TOP_PRODUCTS_SQL = _CLICKS_BY_CITY_PRODUCT_SQL + """
, g AS (SELECT area, product_name, sum(clicks)::BIGINT AS click_count FROM c GROUP BY area, product_name)
, r AS (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC)::INTEGER AS rank FROM g)
SELECT area, product_name, click_count, rank FROM r WHERE rank <= 3
"""

AREA_TOP_PRODUCTS_REMARK_SQL = _CLICKS_BY_CITY_PRODUCT_SQL + """
, g AS (
  SELECT *, sum(clicks) OVER w AS click_count, count(*) OVER w AS n_cities,
         row_number() OVER (PARTITION BY area, product_name ORDER BY clicks DESC, city_name) AS pos
  FROM c WINDOW w AS (PARTITION BY area, product_name)
), s AS (
  SELECT area, product_name, any_value(click_count) AS click_count, any_value(n_cities) AS n_cities,
         string_agg(city_name || ' ' || (clicks * 100 // click_count) || '%', ',' ORDER BY pos)
           FILTER (WHERE pos <= 2) AS top2,
         sum(clicks * 100 // click_count) FILTER (WHERE pos <= 2) AS top2_pct
  FROM g GROUP BY area, product_name
), r AS (
  SELECT area, product_name, click_count::BIGINT AS click_count,
         CASE WHEN n_cities > 2 THEN top2 || ',其他 ' || (100 - top2_pct) || '%' ELSE top2 END AS city_remark,
         rank() OVER (PARTITION BY area ORDER BY click_count DESC)::INTEGER AS rank
  FROM s
)
SELECT * FROM r WHERE rank <= 3
"""

CLICKS_WITH_PRODUCT_SQL = """
SELECT v.date, v.user_id, v.session_id, v.action_time, v.click_product_id, p.product_name
FROM visit_actions v LEFT JOIN product_info p ON v.click_product_id = p.product_id
WHERE v.click_product_id > -1
"""

CITY_CLICK_COVERAGE_SQL = """
SELECT c.city_id, c.city_name, c.area, coalesce(n.clicks, 0)::BIGINT AS clicks
FROM city_info c LEFT JOIN (
  SELECT city_id, count(*) AS clicks FROM visit_actions WHERE click_product_id > -1 GROUP BY city_id
) n ON c.city_id = n.city_id
"""

CITY_CLICK_SHARE_SQL = """
WITH n AS (
  SELECT c.area, c.city_id, c.city_name, count(*) AS clicks
  FROM visit_actions v JOIN city_info c ON v.city_id = c.city_id
  WHERE v.click_product_id > -1 GROUP BY c.area, c.city_id, c.city_name
)
SELECT area, city_id, city_name, clicks::BIGINT AS clicks,
       (clicks * 100 // sum(clicks) OVER (PARTITION BY area))::BIGINT AS share_pct
FROM n
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH n AS (
  SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS clicks
  FROM visit_actions WHERE click_product_id > -1 AND click_category_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, product_id) AS position FROM n
)
SELECT r.category_id, r.product_id, p.product_name, r.clicks::BIGINT AS clicks, r.position::INTEGER AS position
FROM r LEFT JOIN product_info p ON r.product_id = p.product_id WHERE r.position <= 3
"""


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_actions(spark, base_dir).where(is_click())


def _clicks_by_area_product_city(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = clicks(spark, base_dir).groupBy("city_id", "click_product_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    cities = city_info(spark, base_dir).select("city_id", "city_name", "area")
    products = product_info(spark, base_dir).select("product_id", "product_name")
    joined = pairs.join(cities, "city_id", "inner") \
        .join(products, pairs["click_product_id"] == products["product_id"], "inner")
    return joined.groupBy("area", "product_name", "city_name").agg(F.sum("n").alias("clicks"))


def area_top_products(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Products ranked ``n`` or better by clicks in each area; ties share a rank."""
    per_city = _clicks_by_area_product_city(spark, base_dir)
    groups = per_city.groupBy("area", "product_name").agg(F.sum("clicks").cast("bigint").alias("click_count"))
    return rank_at_most(groups, ["area"], "click_count", n) \
        .select("area", "product_name", "click_count", F.col("rank").cast("int"))


def city_remark(top_entries: F.Column, n_cities: F.Column, other_label: str = OTHER_LABEL) -> F.Column:
    """``A 50%,B 33%,other 17%`` from the sorted (position, name, pct) entries of the two largest cities."""
    shown = F.array_join(F.transform(top_entries, lambda e: F.concat(e["name"], F.lit(" "),
                                                                     e["pct"].cast("string"), F.lit("%"))), ",")
    rest = F.lit(100) - F.aggregate(top_entries, F.lit(0).cast("bigint"), lambda acc, e: acc + e["pct"])
    return F.when(n_cities > 2, F.concat(shown, F.lit("," + other_label + " "), rest.cast("string"), F.lit("%"))) \
        .otherwise(shown)


def area_top_products_remark(spark: SparkSession, base_dir: str, n: int = 3,
                             other_label: str = OTHER_LABEL) -> DataFrame:
    """area_top_products plus each group's split of clicks over its two largest cities."""
    per_city = _clicks_by_area_product_city(spark, base_dir)
    g = Window.partitionBy("area", "product_name")
    ordered = g.orderBy(F.col("clicks").desc(), F.col("city_name").asc())
    cities = per_city.select(
        "area", "product_name", "city_name", "clicks",
        F.sum("clicks").over(g).alias("click_count"),
        F.count(F.lit(1)).over(g).alias("n_cities"),
        F.row_number().over(ordered).alias("pos"),
    )
    top = cities.where(F.col("pos") <= 2).withColumn(
        "pct", int_div(F.col("clicks") * F.lit(100), F.col("click_count")))
    groups = top.groupBy("area", "product_name").agg(
        F.first("click_count").cast("bigint").alias("click_count"),
        F.first("n_cities").alias("n_cities"),
        F.array_sort(F.collect_list(F.struct("pos", F.col("city_name").alias("name"), "pct"))).alias("_top"),
    )
    remarked = groups.withColumn("city_remark", city_remark(F.col("_top"), F.col("n_cities"), other_label))
    return rank_at_most(remarked, ["area"], "click_count", n) \
        .select("area", "product_name", "click_count", "city_remark", F.col("rank").cast("int"))


def clicks_with_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with its product name; unknown products keep the click with a null name."""
    products = product_info(spark, base_dir).select("product_id", "product_name")
    c = clicks(spark, base_dir).select("date", "user_id", "session_id", "action_time", "click_product_id")
    return c.join(products, c["click_product_id"] == products["product_id"], "left") \
        .select("date", "user_id", "session_id", "action_time", "click_product_id", "product_name")


def city_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks(spark, base_dir).where(F.col("city_id").isNotNull()) \
        .groupBy("city_id").agg(F.count(F.lit(1)).alias("clicks"))


def city_click_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per city for every city of the city table, 0 for cities without clicks."""
    cities = city_info(spark, base_dir)
    counts = city_click_counts(spark, base_dir)
    return cities.join(counts, "city_id", "left").select(
        "city_id", "city_name", "area", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"))


def city_click_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's floored percentage of its area's clicks (a null area is its own group)."""
    cities = city_info(spark, base_dir)
    per_city = city_click_counts(spark, base_dir).join(cities, "city_id", "inner")
    return share_of_group(per_city, ["area"], "clicks") \
        .select("area", "city_id", "city_name", F.col("clicks").cast("bigint"), "share_pct")


def top_products_per_category(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked products of each click category, with product names."""
    c = clicks(spark, base_dir).where(F.col("click_category_id").isNotNull())
    counts = c.groupBy(F.col("click_category_id").alias("category_id"),
                       F.col("click_product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("clicks"))
    top = top_n_per_group(counts, ["category_id"], [F.col("clicks").desc(), F.col("product_id").asc()], n)
    # The ranked rows are few (n per category), the product table may not be.
    products = product_info(spark, base_dir).select("product_id", "product_name")
    return top.join(products, "product_id", "left").select(
        "category_id", "product_id", "product_name", "clicks", F.col("position").cast("int"))
