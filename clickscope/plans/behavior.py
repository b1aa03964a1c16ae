"""Hot categories of the raw behaviour log and their most active users.

The log is parsed once with column expressions; clicks, carts and buys are
counted in a single conditional aggregation (one scan, one shuffle) instead
of three separate count jobs aligned by joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.ranking import top_k, top_n_per_group
from clickscope.session import new_work_dir
from clickscope.sources.lines import accepted, parse_behavior, quarantine
from clickscope.sources.tables import read_table

COUNTED_ACTIONS = ["click", "cart", "buy"]

_FIELDS_SQL = """
WITH raw AS (
  SELECT file_path, line_no, string_split(value, '------') AS f FROM behavior_lines
), trimmed AS (
  SELECT file_path, line_no,
         CASE WHEN len(f) > 0 AND f[len(f)] = '' THEN f[1:len(f) - 1] ELSE f END AS f
  FROM raw
), ok AS (
  SELECT f[3] AS category_id, f[4] AS user_id, f[6] AS action
  FROM trimmed WHERE len(f) >= 6 AND f[3] <> ''
)
"""

HOT_CATEGORIES_SQL = _FIELDS_SQL + """
, counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE action = 'click')::BIGINT AS clicks,
         count(*) FILTER (WHERE action = 'cart')::BIGINT AS carts,
         count(*) FILTER (WHERE action = 'buy')::BIGINT AS buys
  FROM ok WHERE action IN ('click', 'cart', 'buy') GROUP BY category_id
)
SELECT category_id, clicks, carts, buys,
       row_number() OVER (ORDER BY clicks DESC, carts DESC, buys DESC, category_id)::INTEGER AS position
FROM counts ORDER BY position LIMIT 10
"""

HOT_CATEGORY_TOP_USERS_SQL = """
WITH hot AS (""" + HOT_CATEGORIES_SQL + """)
""" + _FIELDS_SQL.replace("WITH raw AS", ", raw AS") + """
, per_user AS (
  SELECT category_id, user_id, count(*)::BIGINT AS clicks FROM ok
  WHERE action = 'click' AND category_id IN (SELECT category_id FROM hot)
  GROUP BY category_id, user_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, user_id)::INTEGER AS position
  FROM per_user
)
SELECT category_id, user_id, clicks, position FROM ranked WHERE position <= 10
"""

BEHAVIOR_PARSE_METRICS_SQL = """
WITH raw AS (
  SELECT string_split(value, '------') AS f FROM behavior_lines
), t AS (
  SELECT CASE WHEN len(f) > 0 AND f[len(f)] = '' THEN f[1:len(f) - 1] ELSE f END AS f FROM raw
)
SELECT count(*)::BIGINT AS total_lines,
       count(*) FILTER (WHERE len(f) >= 6 AND f[3] <> '')::BIGINT AS accepted,
       count(*) FILTER (WHERE len(f) < 6)::BIGINT AS short,
       count(*) FILTER (WHERE len(f) >= 6 AND f[3] = '')::BIGINT AS empty_category,
       count(*) FILTER (WHERE len(f) >= 6 AND f[3] <> '' AND f[6] IN ('click', 'cart', 'buy'))::BIGINT AS counted,
       count(*) FILTER (WHERE len(f) >= 6 AND f[3] <> '' AND f[6] NOT IN ('click', 'cart', 'buy'))::BIGINT AS other_action
FROM t
"""


def behavior_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted(parse_behavior(read_table(spark, base_dir, "behavior_lines")))


def category_action_counts(records: DataFrame) -> DataFrame:
    """Clicks, carts and buys per category in one pass; categories with none have no row."""
    counted = records.where(F.col("action").isin(COUNTED_ACTIONS))
    return counted.groupBy("category_id").agg(
        F.count_if(F.col("action") == "click").cast("bigint").alias("clicks"),
        F.count_if(F.col("action") == "cart").cast("bigint").alias("carts"),
        F.count_if(F.col("action") == "buy").cast("bigint").alias("buys"),
    )


def rank_hot_categories(records: DataFrame, k: int = 10) -> DataFrame:
    counts = category_action_counts(records)
    order = [F.col("clicks").desc(), F.col("carts").desc(), F.col("buys").desc(), F.col("category_id").asc()]
    return top_k(counts, order, k).select("category_id", "clicks", "carts", "buys",
                                          F.col("position").cast("int"))


def hot_categories(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` categories by (clicks, carts, buys), then category id."""
    return rank_hot_categories(behavior_records(spark, base_dir), k)


def hot_category_top_users(spark: SparkSession, base_dir: str, k: int = 10, n: int = 10) -> DataFrame:
    """For each hot category, the ``n`` users with most clicks on it.

    The log is reduced once to (category, user) action counts; both the hot
    list and the user ranking are derived from that table, so its shuffle is
    computed once and reused."""
    records = behavior_records(spark, base_dir).where(F.col("action").isin(COUNTED_ACTIONS))
    per_user = records.groupBy("category_id", "user_id").agg(
        F.count_if(F.col("action") == "click").cast("bigint").alias("clicks"),
        F.count_if(F.col("action") == "cart").cast("bigint").alias("carts"),
        F.count_if(F.col("action") == "buy").cast("bigint").alias("buys"),
    )
    per_category = per_user.groupBy("category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("clicks", "carts", "buys")])
    order = [F.col("clicks").desc(), F.col("carts").desc(), F.col("buys").desc(), F.col("category_id").asc()]
    # The hot list has at most k rows, so broadcasting it is bounded by k.
    hot = F.broadcast(top_k(per_category, order, k).select("category_id"))
    clicked = per_user.where(F.col("clicks") > 0).join(hot, "category_id", "left_semi")
    ranked = top_n_per_group(clicked, ["category_id"], [F.col("clicks").desc(), F.col("user_id").asc()], n)
    return ranked.select("category_id", "user_id", "clicks", F.col("position").cast("int"))


def behavior_parse_metrics(spark: SparkSession, base_dir: str, hot_dir: str | None = None) -> DataFrame:
    """Accepted and rejected line counts, observed while the hot-category job runs.

    The metrics ride along the hot-category aggregation as an Observation, so
    the log is scanned once for both results; the hot categories are written
    to ``hot_dir`` (a new folder by default)."""
    parsed = parse_behavior(read_table(spark, base_dir, "behavior_lines"))
    reason = F.col("reject_reason")
    ok = reason.isNull()
    counted = ok & F.col("action").isin(COUNTED_ACTIONS)
    obs = Observation("behavior_parse_metrics")
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(reason == "short").alias("short"),
        F.count_if(reason == "empty_category").alias("empty_category"),
        F.count_if(counted).alias("counted"),
        F.count_if(ok & ~F.coalesce(counted, F.lit(False))).alias("other_action"),
    )
    # Writing the hot categories is the action that fills the observation.
    rank_hot_categories(accepted(observed)).write.mode("overwrite") \
        .parquet(hot_dir or new_work_dir(spark, "hot-categories"))
    m = obs.get
    cols = ["total_lines", "accepted", "short", "empty_category", "counted", "other_action"]
    return spark.createDataFrame([tuple(int(m[c]) for c in cols)],
                                 ", ".join(f"{c} BIGINT" for c in cols))


def parse_behavior_log(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed behaviour records; rejected lines are written with file, line and reason."""
    parsed = parse_behavior(read_table(spark, base_dir, "behavior_lines"))
    quarantine(parsed, ["file_path", "line_no"],
               quarantine_dir or new_work_dir(spark, "behavior-quarantine"))
    return accepted(parsed).drop("value")


PARSE_BEHAVIOR_LOG_SQL = """
WITH raw AS (
  SELECT file_path, line_no, string_split(value, '------') AS f FROM behavior_lines
), t AS (
  SELECT file_path, line_no, CASE WHEN len(f) > 0 AND f[len(f)] = '' THEN f[1:len(f) - 1] ELSE f END AS f FROM raw
)
SELECT file_path, line_no, f[1] AS day, try_strptime(f[2], '%d/%m/%Y %H:%M:%S.%f') AS event_time,
       f[3] AS category_id, f[4] AS user_id, f[6] AS action, f[7] AS extra
FROM t WHERE len(f) >= 6 AND f[3] <> ''
"""
