"""Who comes back and what is bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import id_items, valid_day
from clickscope.sources.tables import visit_actions

_ACTIVE_DAYS_SQL = r"""
WITH a AS (
  SELECT DISTINCT user_id, substr(action_time, 1, 10) AS day FROM visit_actions
  WHERE user_id IS NOT NULL AND regexp_full_match(substr(action_time, 1, 10), '\d{4}-\d\d-\d\d')
        AND TRY_CAST(substr(action_time, 1, 10) AS DATE) IS NOT NULL
)
"""

USER_RETENTION_SQL = _ACTIVE_DAYS_SQL + """
, c AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1)
, n AS (
  SELECT cohort_day, date_diff('day', cohort_day::DATE, day::DATE)::INT AS days_later, count(*)::BIGINT AS users
  FROM a JOIN c USING (user_id) GROUP BY 1, 2
), s AS (SELECT cohort_day, count(*)::BIGINT AS cohort_users FROM c GROUP BY 1)
SELECT cohort_day, days_later, users, cohort_users, users::DOUBLE / cohort_users AS share FROM n JOIN s USING (cohort_day)
"""

ROLLING_ACTIVE_USERS_SQL = _ACTIVE_DAYS_SQL + """
, d AS (SELECT DISTINCT day FROM a), s AS (SELECT unnest([1, 7, 28])::INT AS span_days)
SELECT d.day, span_days, count(DISTINCT user_id)::BIGINT AS users
FROM d CROSS JOIN s JOIN a ON a.day <= d.day AND date_diff('day', a.day::DATE, d.day::DATE) < span_days
GROUP BY 1, 2
"""

PRODUCTS_PAID_TOGETHER_SQL = r"""
WITH v AS (SELECT row_number() OVER () AS basket, pay_product_ids AS ids FROM visit_actions WHERE pay_product_ids IS NOT NULL)
, i AS (
  SELECT DISTINCT basket, TRY_CAST(x AS BIGINT) AS id FROM (SELECT basket, trim(unnest(string_split(ids, ','))) AS x FROM v)
  WHERE regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
), n AS (SELECT id, count(*) AS n FROM i GROUP BY 1)
, p AS (SELECT a.id AS product_id, b.id AS other_id, count(*)::BIGINT AS baskets FROM i a JOIN i b USING (basket)
        WHERE a.id <> b.id GROUP BY 1, 2)
SELECT product_id, other_id, baskets, baskets::DOUBLE / a.n AS confidence,
       baskets::DOUBLE / a.n * (SELECT count(DISTINCT basket) FROM i) / b.n AS lift
FROM p JOIN n a ON a.id = product_id JOIN n b ON b.id = other_id
"""


def active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every known user the set of days with an action (``days``), sorted.

    Sets merge before the exchange, so a user with very many rows costs one set per task.
    """
    visits = visit_actions(spark, base_dir).select("user_id", valid_day("action_time").alias("day"))
    return (visits.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("user_id").agg(F.sort_array(F.collect_set("day")).alias("days")))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For users by the first day they were seen: how many are active again each later day."""
    days = active_days(spark, base_dir).select(F.get("days", F.lit(0)).alias("cohort_day"), F.explode("days").alias("day"))
    later = F.datediff(F.to_date("day"), F.to_date("cohort_day")).alias("days_later")
    users = days.groupBy("cohort_day", later).agg(F.count("*").alias("users"))
    # Every user of a cohort is active on its first day, and a cohort has one row per day.
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return users.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))


def rolling_active_users(spark: SparkSession, base_dir: str, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For every active day, the different users of the last 1, 7 and 28 days.

    Each user's set of days becomes the set of days on whose report the user counts, so
    no user is counted twice and no day is compared with all others.
    """
    users = active_days(spark, base_dir)
    reports = [users.select(F.lit(int(span)).alias("span_days"), F.explode(F.array_distinct(F.flatten(F.transform(
        "days", lambda day: F.sequence(F.to_date(day), F.date_add(F.to_date(day), int(span) - 1)))))).alias("date"))
        for span in spans]
    counted = reports[0]
    for report in reports[1:]:
        counted = counted.unionAll(report)
    counted = counted.groupBy("date", "span_days").agg(F.count("*").alias("users"))
    seen = users.select(F.explode("days").alias("day")).distinct().withColumn("date", F.to_date("day"))
    return counted.join(seen, "date").select("day", "span_days", "users")


def products_paid_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products paid in one basket, with confidence and lift, in both directions.

    Equal baskets are counted before pairs are made of their products, so a basket that
    very many customers buy is paired once.
    """
    baskets = (visit_actions(spark, base_dir).select(F.sort_array(F.array_distinct(id_items("pay_product_ids"))).alias("products"))
               .where(F.size("products") > 0).groupBy("products").agg(F.count("*").alias("n")))
    one = baskets.select("products", "n", F.explode("products").alias("product_id"))
    single = one.groupBy("product_id").agg(F.sum("n").alias("sold"))
    pairs = (one.select("product_id", F.explode("products").alias("other_id"), "n").where("product_id <> other_id")
             .groupBy("product_id", "other_id").agg(F.sum("n").alias("baskets")))
    everything = baskets.agg(F.sum("n")).scalar()
    confidence = F.col("baskets") / F.col("sold")
    return (pairs.join(single, "product_id").join(single.select(F.col("product_id").alias("other_id"), F.col("sold").alias("other_sold")), "other_id")
            .select("product_id", "other_id", "baskets", confidence.alias("confidence"),
                    (confidence * everything / F.col("other_sold")).alias("lift")))
