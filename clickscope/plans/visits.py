"""Reports over the visit log: totals, category rankings, per-user, per-day
and per-area activity, repeated rows and session summaries.

Counting distinct sessions for several conditions is done by first reducing
to one row per (group, session) with condition flags and then summing the
flags, which avoids the row expansion of several ``count(DISTINCT ...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import day_of_text, has_list, id_items, is_click, search_keyword
from clickscope.operators.aggregates import int_div, seeded_global_sum, seeded_sum_by_key
from clickscope.operators.ranking import top_k, top_n_per_group
from clickscope.sources.tables import VISIT_COLUMNS, city_info, visit_actions

UNKNOWN_AREA = "unknown"

# DuckDB forms of the shared definitions
_KEYWORD_SQL = "nullif(nullif(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g'), ''), 'null')"
_CLICK_SQL = "click_product_id > -1"

REPEATED_VISIT_ROWS_SQL = f"""
SELECT {", ".join(VISIT_COLUMNS)}, count(*)::BIGINT AS copies
FROM visit_actions GROUP BY ALL HAVING count(*) > 1
"""

VISIT_LOG_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {_KEYWORD_SQL} IS NOT NULL)::BIGINT AS searches,
       count(*) FILTER (WHERE {_CLICK_SQL})::BIGINT AS clicks,
       count(*) FILTER (WHERE order_product_ids <> '' AND order_product_ids <> 'null')::BIGINT AS orders,
       count(*) FILTER (WHERE pay_product_ids <> '' AND pay_product_ids <> 'null')::BIGINT AS pays,
       count(DISTINCT user_id)::BIGINT AS users
FROM visit_actions
"""

_ITEMS_SQL = """
SELECT TRY_CAST(x AS BIGINT) AS category_id, {o} AS o, {p} AS p FROM (
  SELECT trim(unnest(string_split({col}, ','))) AS x FROM visit_actions WHERE {col} IS NOT NULL
) WHERE regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
"""

CATEGORY_CLICK_ORDER_PAY_SQL = f"""
WITH items AS (
  SELECT click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM visit_actions
  WHERE {_CLICK_SQL} AND click_category_id IS NOT NULL
  UNION ALL SELECT category_id, 0 AS c, o, p FROM ({_ITEMS_SQL.format(o=1, p=0, col="order_category_ids")})
  UNION ALL SELECT category_id, 0 AS c, o, p FROM ({_ITEMS_SQL.format(o=0, p=1, col="pay_category_ids")})
), n AS (
  SELECT category_id, sum(c)::BIGINT AS clicks, sum(o)::BIGINT AS orders, sum(p)::BIGINT AS pays
  FROM items GROUP BY category_id
)
SELECT *, row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id)::INTEGER AS position
FROM n ORDER BY position LIMIT 10
"""

LEAST_CLICKED_PRODUCTS_SQL = f"""
SELECT click_product_id, count(*)::BIGINT AS clicks,
       row_number() OVER (ORDER BY count(*), click_product_id)::INTEGER AS position
FROM visit_actions WHERE {_CLICK_SQL} GROUP BY click_product_id ORDER BY position LIMIT 10
"""

DAILY_AREA_VISITS_SQL = """
SELECT substr(v.action_time, 1, 10) AS day, coalesce(c.area, 'unknown') AS area,
       count(*)::BIGINT AS visits, count(DISTINCT v.session_id)::BIGINT AS sessions
FROM visit_actions v LEFT JOIN city_info c ON v.city_id = c.city_id GROUP BY 1, 2
"""

SESSION_PAGE_PATHS_SQL = """
SELECT session_id, min(user_id) AS user_id,
       list(page_id ORDER BY action_time, page_id NULLS LAST) AS pages, count(*)::BIGINT AS actions
FROM visit_actions GROUP BY session_id
"""

SEARCH_KEYWORD_CONTAINS_SQL = """
SELECT date, user_id, session_id, action_time, search_keyword FROM visit_actions
WHERE contains(search_keyword, 'lamp')
"""

CATEGORY_DAILY_PEAK_SUM_SQL = f"""
WITH h AS (
  SELECT click_category_id AS category_id, substr(action_time, 1, 10) AS day, substr(action_time, 12, 2) AS hour,
         count(*) AS n
  FROM visit_actions WHERE {_CLICK_SQL} AND click_category_id IS NOT NULL GROUP BY 1, 2, 3
), d AS (SELECT category_id, day, max(n) AS peak FROM h GROUP BY 1, 2)
SELECT category_id, count(*)::BIGINT AS days, sum(peak)::BIGINT AS peak_sum FROM d GROUP BY 1
"""

CATEGORY_SEEDED_CLICK_SUM_SQL = f"""
SELECT click_category_id AS category_id,
       (count(*) + 5 * count(DISTINCT substr(action_time, 1, 10)))::BIGINT AS seeded_sum
FROM visit_actions WHERE {_CLICK_SQL} AND click_category_id IS NOT NULL GROUP BY 1
"""

SEEDED_GLOBAL_TOTAL_SQL = f"""
SELECT (count(*) + 10 * (4 + 1))::BIGINT AS total FROM visit_actions WHERE {_CLICK_SQL}
"""

CITY_MEAN_SESSION_ACTIONS_SQL = """
SELECT city_id, count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS actions,
       (count(*) // count(DISTINCT session_id))::BIGINT AS mean_actions
FROM visit_actions WHERE city_id IS NOT NULL GROUP BY city_id
"""

DAILY_MAX_SESSION_ACTIONS_SQL = """
SELECT date, max(n)::BIGINT AS max_actions, count(*)::BIGINT AS sessions
FROM (SELECT date, session_id, count(*) AS n FROM visit_actions GROUP BY 1, 2) GROUP BY date
"""

DAILY_AREA_FUNNEL_SQL = f"""
SELECT substr(v.action_time, 1, 10) AS day, coalesce(c.area, 'unknown') AS area,
       count(DISTINCT v.session_id)::BIGINT AS sessions,
       count(DISTINCT v.session_id) FILTER (WHERE {_KEYWORD_SQL} IS NOT NULL)::BIGINT AS search_sessions,
       count(DISTINCT v.session_id) FILTER (WHERE {_CLICK_SQL})::BIGINT AS click_sessions,
       count(DISTINCT v.session_id) FILTER (WHERE order_product_ids <> '' AND order_product_ids <> 'null')::BIGINT
         AS order_sessions,
       count(DISTINCT v.session_id) FILTER (WHERE pay_product_ids <> '' AND pay_product_ids <> 'null')::BIGINT
         AS pay_sessions
FROM visit_actions v LEFT JOIN city_info c ON v.city_id = c.city_id GROUP BY 1, 2
"""

TOP_KEYWORDS_PER_AREA_SQL = f"""
WITH n AS (
  SELECT c.area, {_KEYWORD_SQL} AS keyword, count(*) AS searches
  FROM visit_actions v JOIN city_info c ON v.city_id = c.city_id
  WHERE {_KEYWORD_SQL} IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY searches DESC, keyword) AS position FROM n)
SELECT area, keyword, searches::BIGINT AS searches, position::INTEGER AS position FROM r WHERE position <= 5
"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT user_id, substr(action_time, 1, 10) AS day, count(*)::BIGINT AS actions,
       count(DISTINCT session_id)::BIGINT AS sessions,
       count(*) FILTER (WHERE {_CLICK_SQL})::BIGINT AS clicks,
       min(action_time) AS first_action, max(action_time) AS last_action
FROM visit_actions WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

USER_ORDER_PAY_LISTS_SQL = """
WITH items AS (
  SELECT user_id, TRY_CAST(x AS BIGINT) AS id, side FROM (
    SELECT user_id, trim(unnest(string_split(order_product_ids, ','))) AS x, 'o' AS side
    FROM visit_actions WHERE user_id IS NOT NULL AND order_product_ids IS NOT NULL
    UNION ALL
    SELECT user_id, trim(unnest(string_split(pay_product_ids, ','))) AS x, 'p' AS side
    FROM visit_actions WHERE user_id IS NOT NULL AND pay_product_ids IS NOT NULL
  ) WHERE regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
)
SELECT user_id,
       coalesce(list_sort(list(id) FILTER (WHERE side = 'o')), []::BIGINT[]) AS ordered,
       coalesce(list_sort(list(id) FILTER (WHERE side = 'p')), []::BIGINT[]) AS paid
FROM items GROUP BY user_id
"""


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_info(spark, base_dir).select("city_id", "area")


def _with_area(visits: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    """Left lookup of the area; missing or null areas become 'unknown'."""
    joined = visits.join(_areas(spark, base_dir), "city_id", "left")
    return joined.withColumn("area", F.coalesce(F.col("area"), F.lit(UNKNOWN_AREA)))


def repeated_visit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visit rows occurring more than once, with their number of copies."""
    v = visit_actions(spark, base_dir)
    return v.groupBy(*VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def visit_log_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row totals: rows, searches, clicks, orders, pays and distinct users."""
    v = visit_actions(spark, base_dir)
    return v.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(search_keyword().isNotNull()).alias("searches"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(has_list("order_product_ids")).alias("orders"),
        F.count_if(has_list("pay_product_ids")).alias("pays"),
        F.count_distinct("user_id").alias("users"),
    )


def _weights(c: int, o: int, p: int) -> F.Column:
    return F.struct(F.lit(c).alias("c"), F.lit(o).alias("o"), F.lit(p).alias("p"))


def category_click_order_pay(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` categories by clicks, then orders, then pays (one scan, one shuffle)."""
    v = visit_actions(spark, base_dir)
    click_item = F.when(is_click() & F.col("click_category_id").isNotNull(),
                        F.array(F.struct(F.col("click_category_id").alias("id"), _weights(1, 0, 0).alias("w"))))
    items = F.concat(
        F.coalesce(click_item, F.array().cast("array<struct<id:bigint,w:struct<c:int,o:int,p:int>>>")),
        F.transform(id_items("order_category_ids"), lambda x: F.struct(x.alias("id"), _weights(0, 1, 0).alias("w"))),
        F.transform(id_items("pay_category_ids"), lambda x: F.struct(x.alias("id"), _weights(0, 0, 1).alias("w"))),
    )
    e = v.select(F.explode(items).alias("e")).select(F.col("e.id").alias("category_id"), "e.w.*")
    counts = e.groupBy("category_id").agg(F.sum("c").cast("bigint").alias("clicks"),
                                          F.sum("o").cast("bigint").alias("orders"),
                                          F.sum("p").cast("bigint").alias("pays"))
    order = [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(), F.col("category_id").asc()]
    return top_k(counts, order, k).select("category_id", "clicks", "orders", "pays", F.col("position").cast("int"))


def least_clicked_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clicked products with the fewest clicks (ties by product id)."""
    c = visit_actions(spark, base_dir).where(is_click())
    counts = c.groupBy("click_product_id").agg(F.count(F.lit(1)).alias("clicks"))
    return top_k(counts, [F.col("clicks").asc(), F.col("click_product_id").asc()], k) \
        .select("click_product_id", "clicks", F.col("position").cast("int"))


def daily_area_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and distinct sessions per (day, area), unknown cities under 'unknown'."""
    v = visit_actions(spark, base_dir).select("city_id", "session_id", day_of_text("action_time").alias("day"))
    return _with_area(v, spark, base_dir).groupBy("day", "area").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("session_id").alias("sessions"))


def session_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: its smallest user id, its pages in visit order and its number of rows.

    The page list is the result itself, so each session's pages meet in one
    group; only the three needed columns are carried into the shuffle."""
    v = visit_actions(spark, base_dir).select("session_id", "user_id", "action_time", "page_id")
    key = F.struct(F.col("action_time").alias("t"), F.col("page_id").isNull().alias("n"),
                   F.col("page_id").alias("p"))
    return v.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.transform(F.array_sort(F.collect_list(key)), lambda s: s["p"]).alias("pages"),
        F.count(F.lit(1)).alias("actions"),
    )


def search_keyword_contains(spark: SparkSession, base_dir: str, query: str = "lamp") -> DataFrame:
    """Rows whose search keyword contains ``query`` literally and case-sensitively."""
    v = visit_actions(spark, base_dir)
    return v.where(F.col("search_keyword").contains(F.lit(query))) \
        .select("date", "user_id", "session_id", "action_time", "search_keyword")


def _category_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_actions(spark, base_dir).where(is_click() & F.col("click_category_id").isNotNull()) \
        .select(F.col("click_category_id").alias("category_id"), "action_time")


def category_daily_peak_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: the number of days with clicks and the sum of each day's busiest hourly count."""
    c = _category_clicks(spark, base_dir).select(
        "category_id", day_of_text("action_time").alias("day"),
        F.substring("action_time", 12, 2).alias("hour"))
    hourly = c.groupBy("category_id", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    daily = hourly.groupBy("category_id", "day").agg(F.greatest(F.max("n"), F.lit(0)).alias("peak"))
    return daily.groupBy("category_id").agg(F.count(F.lit(1)).alias("days"),
                                            F.sum("peak").cast("bigint").alias("peak_sum"))


def category_seeded_click_sum(spark: SparkSession, base_dir: str, zero: int = 5) -> DataFrame:
    """Per category: clicks plus ``zero`` for each day bucket holding the category."""
    c = _category_clicks(spark, base_dir).withColumn("bucket", day_of_text("action_time"))
    return seeded_sum_by_key(c, ["category_id"], "bucket", None, zero)


def seeded_global_total(spark: SparkSession, base_dir: str, zero: int = 10, n_buckets: int = 4) -> DataFrame:
    """Total clicks plus ``zero`` per bucket (empty buckets too) and once more at the merge."""
    c = visit_actions(spark, base_dir).where(is_click()).select("user_id")
    return seeded_global_sum(c, None, zero, n_buckets)


def city_mean_session_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: distinct sessions, rows and the truncated mean of rows per session."""
    v = visit_actions(spark, base_dir).where(F.col("city_id").isNotNull()).select("city_id", "session_id")
    per_session = v.groupBy("city_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_session.groupBy("city_id").agg(F.count(F.lit(1)).alias("sessions"),
                                             F.sum("n").cast("bigint").alias("actions"))
    return out.withColumn("mean_actions", int_div(F.col("actions"), F.col("sessions")))


def daily_max_session_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged day: the most rows one session logged that day, and the day's sessions."""
    v = visit_actions(spark, base_dir).select("date", "session_id")
    per_session = v.groupBy("date", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("date").agg(F.max("n").alias("max_actions"),
                                           F.count(F.lit(1)).alias("sessions"))


def daily_area_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (day, area): sessions, and sessions that searched, clicked, ordered and paid."""
    v = visit_actions(spark, base_dir).select(
        "city_id", "session_id", day_of_text("action_time").alias("day"),
        search_keyword().isNotNull().alias("s"), F.coalesce(is_click(), F.lit(False)).alias("c"),
        has_list("order_product_ids").alias("o"), has_list("pay_product_ids").alias("p"))
    v = _with_area(v, spark, base_dir)
    per_session = v.groupBy("day", "area", "session_id").agg(
        *[F.max(F.col(f).cast("int")).alias(f) for f in ("s", "c", "o", "p")])
    return per_session.groupBy("day", "area").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("s").cast("bigint").alias("search_sessions"),
        F.sum("c").cast("bigint").alias("click_sessions"),
        F.sum("o").cast("bigint").alias("order_sessions"),
        F.sum("p").cast("bigint").alias("pay_sessions"),
    )


def top_keywords_per_area(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most searched keywords of each area (keywords trimmed, case kept)."""
    v = visit_actions(spark, base_dir).select("city_id", search_keyword().alias("keyword")) \
        .where(F.col("keyword").isNotNull())
    joined = v.join(_areas(spark, base_dir), "city_id", "inner")
    counts = joined.groupBy("area", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    return top_n_per_group(counts, ["area"], [F.col("searches").desc(), F.col("keyword").asc()], n) \
        .select("area", "keyword", "searches", F.col("position").cast("int"))


def user_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, day): rows, distinct sessions, clicks, first and last action time."""
    v = visit_actions(spark, base_dir).where(F.col("user_id").isNotNull())
    return v.groupBy("user_id", day_of_text("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_click()).alias("clicks"),
        F.min("action_time").alias("first_action"),
        F.max("action_time").alias("last_action"),
    )


def user_order_pay_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: every ordered and every paid product id, each sorted; empty lists, not nulls."""
    v = visit_actions(spark, base_dir).where(F.col("user_id").isNotNull())
    items = v.select("user_id", F.explode(F.concat(
        F.transform(id_items("order_product_ids"), lambda x: F.struct(x.alias("id"), F.lit(0).alias("side"))),
        F.transform(id_items("pay_product_ids"), lambda x: F.struct(x.alias("id"), F.lit(1).alias("side"))),
    )).alias("e")).select("user_id", "e.id", "e.side")
    return items.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == 0, F.col("id")))).alias("ordered"),
        F.array_sort(F.collect_list(F.when(F.col("side") == 1, F.col("id")))).alias("paid"),
    )
