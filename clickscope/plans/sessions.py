"""What happens within sessions: how long pages are looked at, what searches lead
to, how far visitors follow a path, and where web requests pause.

No job sorts a session or a client as a whole; see :mod:`clickscope.operators.sequences`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import has_list, is_click, search_keyword, time_of_text
from clickscope.functions.udfs import register_int_mean
from clickscope.operators.joins import align_counts
from clickscope.operators.sequences import visit_starts, with_latest, with_next
from clickscope.plans.access import REQUESTS_SQL, requests
from clickscope.sources.tables import visit_actions

PAGE_DWELL_TIME_SQL = r"""
WITH v AS (
  SELECT session_id, page_id, epoch_ms(TRY_CAST(action_time AS TIMESTAMP)) AS ms FROM visit_actions
  WHERE regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?')
), s AS (
  SELECT page_id, lead(ms) OVER (PARTITION BY session_id ORDER BY ms, page_id NULLS LAST) - ms AS stay
  FROM v WHERE ms IS NOT NULL
)
SELECT page_id, count(*)::BIGINT AS visits, count(stay)::BIGINT AS stays, coalesce(sum(stay), 0)::BIGINT AS total_ms,
       CASE WHEN count(stay) > 0 THEN sum(stay) // count(stay) END::BIGINT AS mean_ms
FROM s WHERE page_id IS NOT NULL GROUP BY page_id
"""

SEARCH_KEYWORD_RESULTS_SQL = r"""
WITH v AS (
  SELECT session_id, action_time,
         nullif(nullif(regexp_replace(search_keyword, '^\s+|\s+$', '', 'g'), ''), 'null') AS k,
         coalesce(click_product_id > -1, false)::INT AS c,
         coalesce(order_product_ids NOT IN ('', 'null'), false)::INT AS o,
         coalesce(pay_product_ids NOT IN ('', 'null'), false)::INT AS p
  FROM visit_actions
), t AS (
  SELECT session_id, action_time, min(k) AS k, sum(c) AS c, sum(o) AS o, sum(p) AS p FROM v GROUP BY 1, 2
), l AS (
  SELECT last_value(k IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY action_time) AS k, c, o, p FROM t
), n AS (
  SELECT k, 1 AS s, 0 AS c, 0 AS o, 0 AS p FROM v UNION ALL SELECT k, 0, c, o, p FROM l
)
SELECT k AS keyword, sum(s)::BIGINT AS searches, sum(c)::BIGINT AS clicks, sum(o)::BIGINT AS orders, sum(p)::BIGINT AS pays
FROM n WHERE k IS NOT NULL GROUP BY k
"""

SESSION_CONVERSION_FUNNEL_SQL = """
WITH v AS (
  SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id NULLS LAST) AS pos
  FROM visit_actions
), a AS (SELECT session_id, min(pos) AS pos FROM v WHERE page_id = 1 GROUP BY 1)
, b AS (SELECT session_id, min(v.pos) AS pos FROM v JOIN a USING (session_id) WHERE page_id = 2 AND v.pos > a.pos GROUP BY 1)
, c AS (SELECT session_id, min(v.pos) AS pos FROM v JOIN b USING (session_id) WHERE page_id = 3 AND v.pos > b.pos GROUP BY 1)
, n AS (
  SELECT 1 AS step, count(*) AS sessions FROM a UNION ALL SELECT 2, count(*) FROM b UNION ALL SELECT 3, count(*) FROM c
)
SELECT 1::INT AS path_no, step::INT AS step, step::BIGINT AS page_id, sessions::BIGINT AS sessions,
       sessions::DOUBLE / nullif(lag(sessions) OVER (ORDER BY step), 0) AS rate
FROM n
"""


def page_dwell_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long visitors stay on each page: the time until the session's next visit, in milliseconds.

    Of visits at the same moment, all but the last stay for no time, so each moment of
    a session is one row in the search for the next one. A visit to an unknown page
    ends the stay before it; its own stay belongs to no page. The mean comes from the
    SQL aggregate ``int_mean``, merging one partial sum per page and hour.
    """
    visits = (visit_actions(spark, base_dir).select("session_id", "page_id", time_of_text("action_time").alias("time"))
              .where(F.col("time").isNotNull()).withColumn("time_text", F.date_format("time", "yyyy-MM-dd HH:mm:ss.SSS")))
    last_page = F.max(F.struct(F.col("page_id").isNull().alias("unknown"), "page_id"))["page_id"]
    moments = (visits.groupBy("session_id", "time_text", F.unix_millis("time").alias("ms"))
               .agg(last_page.alias("page_id")))
    stays = with_next(moments, "session_id", "time_text", "ms", "next_ms")
    hour = F.substring("time_text", 1, 13).alias("hour")
    # The last visit of a session is a visit without a stay.
    ends = stays.where(F.col("page_id").isNotNull()).groupBy("page_id", hour).agg(
        F.count_if(F.col("next_ms").isNull()).alias("unended"), F.sum(F.col("next_ms") - F.col("ms")).alias("total"))
    seen = visits.where(F.col("page_id").isNotNull()).groupBy("page_id", hour).agg(F.count("*").alias("visits"))
    align_counts([seen, ends], ["page_id", "hour"]).createOrReplaceTempView("page_stays")
    mean = register_int_mean(spark)
    return spark.sql(f"""
        SELECT page_id, sum(visits) AS visits, sum(visits - unended) AS stays, sum(total) AS total_ms, mean_ms
        FROM page_stays JOIN (SELECT page_id, {mean}(total, visits - unended) AS mean_ms FROM page_stays GROUP BY page_id)
        USING (page_id) GROUP BY page_id, mean_ms""")


def search_keyword_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each keyword its searches, and the clicks, orders and pays credited to it.

    An action is credited to the session's latest search at or before it. Of searches
    at the same moment, the keyword first by code point gets the credit.
    """
    count = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    actions = visit_actions(spark, base_dir).select(
        "session_id", "action_time", search_keyword().alias("keyword"), count(is_click()).alias("clicks"),
        count(has_list("order_product_ids")).alias("orders"), count(has_list("pay_product_ids")).alias("pays"))
    results = ["clicks", "orders", "pays"]
    moments = actions.groupBy("session_id", "action_time").agg(
        F.min("keyword").alias("searched"), *[F.sum(c).alias(c) for c in results])
    credited = (with_latest(moments, "session_id", "action_time", "searched", "keyword").where(F.col("keyword").isNotNull())
                .groupBy("keyword").agg(*[F.sum(c).alias(c) for c in results]))
    searches = actions.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(F.count("*").alias("searches"))
    return align_counts([searches, credited], ["keyword"])


def steps_reached(visits: DataFrame, paths: Sequence[Sequence[int]]) -> DataFrame:
    """For every session with a page of the paths, how many steps of each path it reaches: ``reached``, an array.

    A group of visits is summed up as a small table: for each path and each number of
    steps reached before it, the number reached after it. Tables of neighbouring groups
    compose, so a long session is worked off by minutes, then hours, then as a whole.
    """
    steps = F.lit([list(map(int, path)) for path in paths]).cast("array<array<bigint>>")
    unmoved = F.lit([list(range(len(path) + 1)) for path in paths]).cast("array<array<int>>")

    def visit(state: F.Column, page: F.Column) -> F.Column:
        moved = lambda after, path: F.transform(after, lambda n: n + F.coalesce(F.get(path, n) == page, F.lit(False)).cast("int"))
        return F.zip_with(state, steps, moved)

    def compose(state: F.Column, later: F.Column) -> F.Column:
        return F.zip_with(state, later, lambda before, after: F.transform(before, lambda n: F.get(after, n)))

    wanted = visits.where(F.col("page_id").isin(sorted({int(page) for path in paths for page in path})))
    tables = (wanted.groupBy("session_id", F.substring("action_time", 1, 16).alias("part"))
              .agg(F.array_sort(F.collect_list(F.struct("action_time", "page_id"))).alias("visits"))
              .select("session_id", "part", F.aggregate("visits", unmoved, lambda s, v: visit(s, v["page_id"])).alias("table")))
    for characters in (13, 0):
        tables = (tables.groupBy("session_id", F.substring("part", 1, characters).alias("wider"))
                  .agg(F.array_sort(F.collect_list(F.struct("part", "table"))).alias("parts"))
                  .select("session_id", F.col("wider").alias("part"),
                          F.aggregate("parts", unmoved, lambda s, p: compose(s, p["table"])).alias("table")))
    return tables.select("session_id", F.transform("table", lambda path: F.get(path, F.lit(0))).alias("reached"))


def session_conversion_funnel(spark: SparkSession, base_dir: str, paths: Sequence[Sequence[int]] = ((1, 2, 3),)) -> DataFrame:
    """How many sessions reach each step of each path in order; other visits may lie between the steps."""
    reached = steps_reached(visit_actions(spark, base_dir).select("session_id", "action_time", "page_id"), paths)
    counts = reached.select(F.posexplode("reached").alias("path", "steps")).groupBy("path", "steps").agg(F.count("*").alias("n"))
    wanted = spark.createDataFrame([(no, step, int(page)) for no, path in enumerate(paths) for step, page in enumerate(path, 1)],
                                   "path int, step int, page_id long")
    # Both sides are as small as the list of paths.
    at_least = (wanted.join(counts, (wanted["path"] == counts["path"]) & (counts["steps"] >= wanted["step"] - 1), "left")
                .groupBy(wanted["path"], "step", "page_id")
                .agg(F.coalesce(F.sum(F.when(F.col("steps") >= F.col("step"), F.col("n"))), F.lit(0)).alias("sessions"),
                     F.sum("n").alias("before")))
    rate = F.when(F.col("step") > 1, F.try_divide(F.col("sessions").cast("double"), F.col("before")))
    return at_least.select((F.col("path") + 1).alias("path_no"), "step", "page_id", "sessions", rate.alias("rate"))


WEB_SESSIONS_SQL = REQUESTS_SQL + """
, o AS (
  SELECT *, row_number() OVER w AS pos, coalesce(epoch_us(request_time) - epoch_us(lag(request_time) OVER w) > 1800000000, true)
         AS starts
  FROM requests WINDOW w AS (PARTITION BY ip ORDER BY request_time, file_path, line_no)
), s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY ip ORDER BY pos) AS session FROM o)
SELECT ip, min(request_time) AS session_start, max(request_time) AS session_end, count(*)::BIGINT AS requests,
       count(DISTINCT path)::BIGINT AS paths, arg_min(path, pos) AS entry_path, arg_max(path, pos) AS exit_path
FROM s GROUP BY ip, session
"""


def web_sessions(spark: SparkSession, base_dir: str, pause_minutes: int = 30) -> DataFrame:
    """The sessions of each client address, which end where it pauses for more than ``pause_minutes``.

    Requests are first counted by moment and path. The search for pauses then sees at
    most one row per second and client, and a client's busiest session is added up in parts.
    """
    place = F.struct("request_time", "file_path", "line_no", "path")
    seen = requests(spark, base_dir).groupBy("ip", "request_time", "path").agg(
        F.count("*").alias("requests"), F.min(place).alias("first"), F.max(place).alias("last"))
    starts = visit_starts(seen.select("ip", "request_time").distinct(), "ip", "request_time", pause_minutes * 60)
    by_path = seen.join(starts, ["ip", "request_time"]).groupBy("ip", "session_start", "path").agg(
        F.sum("requests").alias("requests"), F.min("first").alias("first"), F.max("last").alias("last"))
    return by_path.groupBy("ip", "session_start").agg(
        F.max("last.request_time").alias("session_end"), F.sum("requests").alias("requests"), F.count("*").alias("paths"),
        F.min("first")["path"].alias("entry_path"), F.max("last")["path"].alias("exit_path"))
