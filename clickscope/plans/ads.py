"""Ad-click log jobs: typed parsing, regional ad rankings, ban-list filtering,
the batch upsert of daily counts, and the click-fraud blacklist rules.

The blacklist rules are written as one DataFrame function,
:func:`blacklist_step`, over clicks tagged with their 3-second arrival batch
and the state before them (banned users and stored counts).  A user's ban
depends only on that user's own clicks and counts, so the step handles any
number of consecutive batches at once with window functions: it is what the
streaming job runs on each micro-batch, and it gives the same answer as
processing the batches one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import floor_to_seconds
from clickscope.operators.ranking import top_n_per_group
from clickscope.session import new_work_dir
from clickscope.sources.lines import accepted, ad_clicks, parse_ad_click_values, quarantine
from clickscope.sources.tables import read_table

BATCH_SECONDS = 3
BATCH_THRESHOLD = 30        # clicks on one ad within one batch that ban a user
DAILY_THRESHOLD = 300_000   # stored clicks on one ad in one day that ban a user

# Clicks of any table with a ``value`` column; ``columns`` are kept beside them.
PARSED_VALUE_SQL = """
WITH f AS (
  SELECT {columns}, string_split(value, ' ') AS f FROM {source}
), t AS (
  SELECT * REPLACE (CASE WHEN len(f) > 0 AND f[len(f)] = '' THEN f[1:len(f) - 1] ELSE f END AS f) FROM f
), clicks AS (
  SELECT * EXCLUDE (f), TRY_CAST(f[1] AS BIGINT) AS ms, f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
  FROM t WHERE len(f) >= 5 AND f[4] <> '' AND f[5] <> '' AND regexp_full_match(f[1], '[+-]?[0-9]+')
         AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
"""
CLICKS_SQL = PARSED_VALUE_SQL.format(columns="record_id, arrival_ts", source="ad_click_log")

PARSE_AD_CLICKS_SQL = CLICKS_SQL + """
SELECT record_id, arrival_ts, make_timestamp(ms * 1000) AS event_time,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%d') AS day, area, city, user_id, ad_id
FROM clicks
"""

TOP_ADS_PER_AREA_SQL = CLICKS_SQL + """
, n AS (SELECT area, ad_id, count(*) AS clicks FROM clicks GROUP BY 1, 2)
, r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY clicks DESC, ad_id) AS position FROM n)
SELECT area, ad_id, clicks::BIGINT AS clicks, position::INTEGER AS position FROM r WHERE position <= 3
"""

UNBLOCKED_CLICKS_SQL = CLICKS_SQL + """
SELECT record_id, make_timestamp(ms * 1000) AS event_time, user_id, ad_id FROM clicks
WHERE user_id NOT IN (SELECT userid FROM blocked_users)
"""

AD_COUNTS_MERGE_SQL = CLICKS_SQL + """
, n AS (SELECT strftime(make_timestamp(ms * 1000), '%Y-%m-%d') AS dt, user_id AS userid, ad_id AS adid,
               count(*) AS count FROM clicks GROUP BY 1, 2, 3)
SELECT coalesce(s.dt, n.dt) AS dt, coalesce(s.userid, n.userid) AS userid, coalesce(s.adid, n.adid) AS adid,
       (coalesce(s.count, 0) + coalesce(n.count, 0))::BIGINT AS count
FROM user_ad_daily_counts s FULL OUTER JOIN n ON s.dt = n.dt AND s.userid = n.userid AND s.adid = n.adid
"""

PUBLISH_AD_CLICKS_SQL = CLICKS_SQL + """
SELECT ms::VARCHAR || ' ' || area || ' ' || city || ' ' || user_id || ' ' || ad_id || ' ' AS value FROM clicks
"""

# Batch-by-batch model of the blacklist: a user's first batch reaching either threshold.
_BLACKLIST_SQL = CLICKS_SQL + """
, live AS (
  SELECT * FROM clicks WHERE user_id NOT IN (SELECT userid FROM blocked_users)
), k AS (
  SELECT to_timestamp(floor(epoch_us(arrival_ts) / 3000000) * 3) AS batch_start,
         strftime(make_timestamp(ms * 1000), '%Y-%m-%d') AS dt, user_id AS userid, ad_id AS adid, count(*) AS n
  FROM live GROUP BY 1, 2, 3, 4
), s AS (
  SELECT k.*, coalesce(u.count, 0) AS s0,
         sum(CASE WHEN n < 30 THEN n ELSE 0 END) OVER (PARTITION BY k.dt, k.userid, k.adid ORDER BY batch_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM k LEFT JOIN user_ad_daily_counts u ON k.dt = u.dt AND k.userid = u.userid AND k.adid = u.adid
), bans AS (
  SELECT userid, min(batch_start) AS banned_at FROM s
  WHERE n >= 30 OR s0 + run >= 300000 GROUP BY userid
)
"""

AD_CLICK_BLACKLIST_SQL = _BLACKLIST_SQL + """
SELECT userid, banned_at FROM bans
UNION ALL SELECT userid, NULL::TIMESTAMPTZ FROM blocked_users
"""

AD_CLICK_DAILY_COUNTS_SQL = _BLACKLIST_SQL + """
, added AS (
  SELECT s.dt, s.userid, s.adid, sum(s.n) AS n FROM s LEFT JOIN bans b ON s.userid = b.userid
  WHERE s.n < 30 AND (b.banned_at IS NULL OR s.batch_start <= b.banned_at) GROUP BY 1, 2, 3
)
SELECT coalesce(u.dt, a.dt) AS dt, coalesce(u.userid, a.userid) AS userid, coalesce(u.adid, a.adid) AS adid,
       (coalesce(u.count, 0) + coalesce(a.n, 0))::BIGINT AS count
FROM user_ad_daily_counts u FULL OUTER JOIN added a ON u.dt = a.dt AND u.userid = a.userid AND u.adid = a.adid
"""


def click_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_click_log")


def parsed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_clicks(click_records(spark, base_dir))


def parse_ad_clicks(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed clicks with arrival data; rejected records are written with their record id."""
    parsed = parse_ad_click_values(click_records(spark, base_dir))
    quarantine(parsed, ["record_id"], quarantine_dir or new_work_dir(spark, "ad-click-quarantine"))
    return accepted(parsed).drop("value")


def top_ads_per_area(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads of each area, ties by ad id."""
    counts = parsed_clicks(spark, base_dir).groupBy("area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return top_n_per_group(counts, ["area"], [F.col("clicks").desc(), F.col("ad_id").asc()], n) \
        .select("area", "ad_id", "clicks", F.col("position").cast("int"))


def unblocked_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose user is not on the stored ban list (exact text match)."""
    banned = read_table(spark, base_dir, "blocked_users").select(F.col("userid").alias("user_id"))
    return parsed_clicks(spark, base_dir).join(banned, "user_id", "left_anti") \
        .select("record_id", "event_time", "user_id", "ad_id")


def encode_click(clicks: DataFrame) -> DataFrame:
    """A click as the record ``ts area city user ad `` (single spaces, one trailing space)."""
    ms = F.unix_millis(F.col("event_time")).cast("string")
    return clicks.select(F.concat_ws(" ", ms, "area", "city", "user_id", "ad_id", F.lit("")).alias("value"))


def daily_click_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(F.col("day").alias("dt"), F.col("user_id").alias("userid"),
                          F.col("ad_id").alias("adid")).agg(F.count(F.lit(1)).alias("count"))


def merge_counts(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Upsert: add increments to stored (dt, userid, adid) counts, inserting new keys.
    A union and one aggregation on the key, so it is one shuffle."""
    keys = ["dt", "userid", "adid"]
    return stored.select(*keys, "count").unionByName(increments.select(*keys, "count")) \
        .groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def ad_counts_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all clicks into the stored daily counts as one batch upsert and write the merged table.

    The output folder is replaced as a whole, so running twice on the same
    input gives the same table."""
    path = out_dir or new_work_dir(spark, "ad-counts-merged")
    stored = read_table(spark, base_dir, "user_ad_daily_counts")
    merged = merge_counts(stored, daily_click_counts(parsed_clicks(spark, base_dir)))
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- blacklist rules --------------------------------------------------------

@dataclass(frozen=True)
class BlacklistRules:
    batch_seconds: int = BATCH_SECONDS
    batch_threshold: int = BATCH_THRESHOLD
    daily_threshold: int = DAILY_THRESHOLD

    def __post_init__(self) -> None:
        if self.daily_threshold < self.batch_threshold:
            raise ValueError("daily threshold must not be below the batch threshold")


def with_batch(clicks: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Tag clicks with the start of their epoch-aligned arrival batch."""
    return clicks.withColumn("batch_start", floor_to_seconds(F.col("arrival_ts"), seconds))


def blacklist_step(clicks: DataFrame, banned: DataFrame, stored: DataFrame,
                   rules: BlacklistRules = BlacklistRules()) -> tuple[DataFrame, DataFrame]:
    """Apply the ban rules to clicks of one or more consecutive batches.

    ``clicks`` has batch_start, day, user_id, ad_id; ``banned`` has userid;
    ``stored`` has dt, userid, adid, count.  Returns ``(new_bans, totals)``:
    new_bans (userid, banned_at) and totals (dt, userid, adid, count), the new
    absolute stored count of every key the batches added to.

    Per batch: clicks of already banned users are dropped; the rest are
    counted per (day, user, ad).  A count of at least the batch threshold bans
    the user and is not stored; smaller counts are added to the stored count,
    and a total reaching the daily threshold bans the user.  A ban starts with
    the next batch, so the user's other keys of the banning batch still count.
    """
    live = clicks.join(banned.select(F.col("userid").alias("user_id")), "user_id", "left_anti")
    k = live.groupBy("batch_start", F.col("day").alias("dt"), F.col("user_id").alias("userid"),
                     F.col("ad_id").alias("adid")).agg(F.count(F.lit(1)).alias("n"))
    k = k.join(stored.select("dt", "userid", "adid", F.col("count").alias("s0")),
               ["dt", "userid", "adid"], "left").withColumn("s0", F.coalesce("s0", F.lit(0)))
    small = F.col("n") < rules.batch_threshold
    run_w = Window.partitionBy("dt", "userid", "adid").orderBy("batch_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = k.withColumn("run", F.sum(F.when(small, F.col("n")).otherwise(F.lit(0))).over(run_w))
    trigger = ~small | (F.col("s0") + F.col("run") >= rules.daily_threshold)
    # First banning batch per user: a partial aggregation, joined back so that
    # adaptive execution can split a hot user's rows in the join.
    new_bans = k.where(trigger).groupBy("userid").agg(F.min("batch_start").alias("banned_at"))
    k = k.join(new_bans.withColumnRenamed("banned_at", "ban_batch"), "userid", "left")
    processed = k.where(small & (F.col("ban_batch").isNull() | (F.col("batch_start") <= F.col("ban_batch"))))
    totals = processed.groupBy("dt", "userid", "adid") \
        .agg((F.first("s0") + F.sum("n")).cast("bigint").alias("count"))
    return new_bans, totals


# --- click-fraud scores --------------------------------------------------------

BURST_SECONDS = 2          # a burst is many clicks on one ad within this many seconds
LATE_SECONDS = 60          # clicks arriving later than this after their event time count as late
SCORE_WEIGHTS = {"burst": 0.6, "redelivery": 0.2, "late": 0.1, "blocked": 0.1}


def click_fraud_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad-click user: volume, the largest burst on one ad within 2 seconds of
    arrival, redelivered records, late arrivals, whether already blocked, and a
    score in [0, 1] weighting those signals (a burst of ``BATCH_THRESHOLD``
    clicks or more saturates its part).

    Bursts are found on per-second counts: each (user, ad, second) count is
    added to the next second's by a ``lead`` over that user's and ad's seconds,
    so a hot account costs one row per active second, not per click."""
    clicks = parsed_clicks(spark, base_dir)
    per_second = clicks.groupBy("user_id", "ad_id", F.floor(F.unix_micros("arrival_ts") / 1_000_000).alias("sec")) \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id", "ad_id").orderBy("sec")
    nxt_sec, nxt_n = F.lead("sec").over(w), F.lead("n").over(w)
    window_n = F.col("n") + F.when(nxt_sec - F.col("sec") < BURST_SECONDS, nxt_n).otherwise(F.lit(0))
    bursts = per_second.select("user_id", window_n.alias("burst")).groupBy("user_id") \
        .agg(F.max("burst").alias("max_burst"))
    lag_s = (F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / 1_000_000
    base = clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("ad_id").alias("distinct_ads"),
        F.count_if(lag_s > LATE_SECONDS).alias("late_clicks"),
    )
    # A redelivered record repeats an earlier record's whole content.
    redelivered = clicks.groupBy("user_id", "event_time", "area", "city", "ad_id") \
        .agg((F.count(F.lit(1)) - 1).alias("dup")).groupBy("user_id").agg(F.sum("dup").alias("redelivered"))
    blocked = read_table(spark, base_dir, "blocked_users").select(F.col("userid").alias("user_id"),
                                                                  F.lit(True).alias("blocked"))
    # The ban list may grow with the data, so the plan is left to Catalyst.
    out = base.join(bursts, "user_id").join(redelivered, "user_id").join(blocked, "user_id", "left") \
        .withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    wts = SCORE_WEIGHTS
    score = (F.lit(wts["burst"]) * F.least(F.col("max_burst") / F.lit(BATCH_THRESHOLD), F.lit(1.0))
             + F.lit(wts["redelivery"]) * F.col("redelivered") / F.col("clicks")
             + F.lit(wts["late"]) * F.col("late_clicks") / F.col("clicks")
             + F.lit(wts["blocked"]) * F.col("blocked").cast("double"))
    return out.select("user_id", "clicks", "distinct_ads", F.col("max_burst").cast("bigint"),
                      F.col("redelivered").cast("bigint"), F.col("late_clicks").cast("bigint"), "blocked",
                      F.round(score, 6).alias("score"))
