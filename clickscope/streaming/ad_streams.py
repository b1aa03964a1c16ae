"""Streaming jobs over the ad-click log.

Each micro-batch writes its own partition of a Parquet table. Windowed counts are the
sum of what the micro-batches add. The blacklist and the event-time report keep
their state in such tables and apply the same DataFrame rules as the batch jobs.
Their rules go by 3-second intervals of arrival, which can be split over files. The
clicks of the newest interval therefore wait in a table of their own until a later
interval has begun, so results do not depend on where files end.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import floor_to_seconds
from clickscope.plans.ads import CLICKS_SQL, BlacklistRules, blacklist_step, encode_click, with_batch
from clickscope.session import new_work_dir
from clickscope.sources.lines import ad_clicks
from clickscope.sources.tables import read_table, table_path
from clickscope.streaming.runner import (
    drain, file_glob, latest_by_key, latest_version, read_click_stream, read_versions,
    run_foreach_batch, write_batch_partition,
)

BAN_SCHEMA = "userid STRING, banned_at TIMESTAMP"
WINDOW_KEYS = ["window_start", "window_end", "ad_id"]
COUNT_SCHEMA = "dt STRING, userid STRING, adid STRING, count BIGINT"


def click_source(spark: SparkSession, base_dir: str) -> str:
    """The ad-click table of ``base_dir`` as a file-stream path."""
    return file_glob(table_path(base_dir, "ad_click_log"))


# --- windowed counts ------------------------------------------------------------

def _versioned_sink(out: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)
    return step


def run_window_counts(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, length: str,
                      slide: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Count clicks per window and ad. Each micro-batch writes what it adds, so no click
    comes too late, in whatever order the files are read, and no state is kept."""
    window = F.window("arrival_ts", length, slide) if slide else F.window("arrival_ts", length)

    def step(batch: DataFrame, batch_id: int) -> None:
        counts = ad_clicks(batch).groupBy(window.alias("w"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
        write_batch_partition(counts.select("w.start", "w.end", "ad_id", "clicks").toDF(*WINDOW_KEYS, "clicks"), out, batch_id)

    drain(run_foreach_batch(read_click_stream(spark, source, max_files_per_trigger), step, checkpoint))


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    added = read_versions(spark, out, "window_start TIMESTAMP, window_end TIMESTAMP, ad_id STRING, clicks BIGINT")
    return added.groupBy(*WINDOW_KEYS).agg(F.sum("clicks").alias("clicks"))


def _window_job(spark: SparkSession, base_dir: str, name: str, length: str, slide: str | None,
                work_dir: str | None) -> DataFrame:
    root = work_dir or new_work_dir(spark, name)
    run_window_counts(spark, click_source(spark, base_dir), os.path.join(root, "out"),
                      os.path.join(root, "checkpoint"), length, slide)
    return read_window_counts(spark, os.path.join(root, "out"))


def stream_batch_ad_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clicks per ad within each epoch-aligned 3-second arrival batch."""
    counts = _window_job(spark, base_dir, "batch-ad-counts", "3 seconds", None, work_dir)
    return counts.select(F.col("window_start").alias("batch_start"), "ad_id", "clicks")


def ad_clicks_tumbling_window(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clicks per ad in half-open 6-second arrival windows."""
    return _window_job(spark, base_dir, "tumbling-ad-counts", "6 seconds", None, work_dir)


def ad_clicks_sliding_window(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clicks per ad over 9-second arrival windows sliding every 3 seconds; empty windows omitted."""
    return _window_job(spark, base_dir, "sliding-ad-counts", "9 seconds", "3 seconds", work_dir)


def run_running_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    clicks = ad_clicks(read_click_stream(spark, source, max_files_per_trigger))
    totals = clicks.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.max(floor_to_seconds(F.col("arrival_ts"), 3)).alias("last_batch_start"))
    drain(run_foreach_batch(totals, _versioned_sink(out), checkpoint, output_mode="complete"))


def stream_running_ad_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running click totals of every ad seen, republished in full after each batch."""
    root = work_dir or new_work_dir(spark, "running-ad-counts")
    out = os.path.join(root, "out")
    run_running_counts(spark, click_source(spark, base_dir), out, os.path.join(root, "checkpoint"))
    versions = read_versions(spark, out, "ad_id STRING, clicks BIGINT, last_batch_start TIMESTAMP")
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


# --- stream-stream self join --------------------------------------------------

def run_repeat_pairs(spark: SparkSession, source: str, out: str, checkpoint: str,
                     interval_seconds: int = 5, max_files_per_trigger: int | None = None) -> None:
    """Pair clicks of one user on one ad within the same epoch-aligned interval.

    Both sides carry a watermark and the join is bounded by an arrival-time
    range, so state for closed intervals is dropped."""
    def side(alias: str) -> DataFrame:
        c = ad_clicks(read_click_stream(spark, source, max_files_per_trigger))
        c = c.withColumn("window_start", floor_to_seconds(F.col("arrival_ts"), interval_seconds))
        return c.withWatermark("arrival_ts", f"{interval_seconds} seconds").select(
            *[F.col(x).alias(f"{alias}_{x}") for x in ("record_id", "arrival_ts", "window_start", "user_id", "ad_id")])
    a, b = side("a"), side("b")
    cond = (F.col("a_user_id") == F.col("b_user_id")) & (F.col("a_ad_id") == F.col("b_ad_id")) \
        & (F.col("a_window_start") == F.col("b_window_start")) & (F.col("a_record_id") < F.col("b_record_id")) \
        & (F.col("b_arrival_ts") >= F.col("a_arrival_ts") - F.expr(f"INTERVAL {interval_seconds} SECONDS")) \
        & (F.col("b_arrival_ts") <= F.col("a_arrival_ts") + F.expr(f"INTERVAL {interval_seconds} SECONDS"))
    pairs = a.join(b, cond, "inner").select(
        F.col("a_window_start").alias("window_start"), F.col("a_user_id").alias("user_id"),
        F.col("a_ad_id").alias("ad_id"), F.col("a_record_id").alias("first_record_id"),
        F.col("b_record_id").alias("second_record_id"))
    drain(run_foreach_batch(pairs, _versioned_sink(out), checkpoint, output_mode="append"))


def repeat_click_pairs(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Pairs of different clicks of one user on one ad arriving in the same 5-second interval."""
    root = work_dir or new_work_dir(spark, "repeat-click-pairs")
    out = os.path.join(root, "out")
    run_repeat_pairs(spark, click_source(spark, base_dir), out, os.path.join(root, "checkpoint"))
    return read_versions(spark, out, "window_start TIMESTAMP, user_id STRING, ad_id STRING, "
                                     "first_record_id BIGINT, second_record_id BIGINT").drop("batch_id")


# --- intervals of arrival -----------------------------------------------------------

def closed_intervals(spark: SparkSession, clicks: DataFrame, waiting: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The waiting and the new clicks, without those of the newest interval, which wait on.

    ``clicks`` has ``batch_start``, the start of its interval. A click that arrives
    in a file after its interval has closed forms an interval of its own. Also returns
    the persisted table of all these clicks, which the caller unpersists."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in clicks.schema.fields)
    seen = latest_version(spark, waiting, schema, before=batch_id).unionByName(clicks).persist()
    newest = F.timestamp_micros(F.lit(seen.agg(F.unix_micros(F.max("batch_start"))).first()[0]).cast("bigint"))
    write_batch_partition(seen.where(F.col("batch_start") == newest), waiting, batch_id)
    return seen.where(F.col("batch_start") < newest), seen


# --- event-time minutes with an explicit watermark ---------------------------

MINUTE_SCHEMA = "minute_start TIMESTAMP, area STRING, clicks BIGINT, dropped_late BIGINT"
MINUTE_CLICK_SCHEMA = "batch_start TIMESTAMP, event_time TIMESTAMP, area STRING"
MARK_SCHEMA = "max_event_us BIGINT"


def event_time_minutes_step(clicks: DataFrame, previous_max_us: int | None,
                            delay_seconds: int = 600) -> tuple[DataFrame, DataFrame]:
    """Per (minute, area) kept and dropped clicks of whole consecutive intervals.

    The watermark after an interval is the greatest event time seen so far minus
    the delay; a click is dropped when its minute ends at or before the
    watermark left by the previous interval.  Returns (counts, greatest event
    time in epoch microseconds)."""
    c = clicks.withColumn("minute_start", floor_to_seconds(F.col("event_time"), 60))
    per_interval = c.groupBy("batch_start").agg(F.max(F.unix_micros("event_time")).alias("m"))
    # One row per interval; the running maximum over earlier ones.
    before = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("m").over(before), F.lit(previous_max_us).cast("bigint"))
    marks = per_interval.withColumn("mark", seen - delay_seconds * 1_000_000)
    late = F.coalesce(F.unix_micros("minute_start") + 60_000_000 <= F.col("mark"), F.lit(False))
    counts = c.join(marks.select("batch_start", "mark"), "batch_start").groupBy("minute_start", "area").agg(
        F.count_if(~late).alias("clicks"), F.count_if(late).alias("dropped_late"))
    return counts, per_interval.agg(F.max("m").alias("max_event_us"))


def _sum_minutes(df: DataFrame) -> DataFrame:
    return df.groupBy("minute_start", "area").agg(F.sum("clicks").cast("bigint").alias("clicks"),
                                                  F.sum("dropped_late").cast("bigint").alias("dropped_late"))


def _greatest_event(spark: SparkSession, state: str, before: int | None = None) -> int | None:
    return read_versions(spark, os.path.join(state, "marks"), MARK_SCHEMA, before).agg(F.max("max_event_us")).first()[0]


def run_event_time_minutes(spark: SparkSession, source: str | DataFrame, state: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, delay_seconds: int = 600) -> None:
    """Per-minute clicks with a watermark, emitting each window once it closes.

    State is the set of open windows with their running counts (one version
    per batch).  Each batch adds its counts to the open windows, emits those
    whose minute ends at or before the new watermark to the ``emitted`` table
    and keeps the rest open, so state never holds closed windows.  Clicks
    that arrive for an already closed window are dropped and reported as a
    later ``dropped_late`` emission of that window."""
    open_dir, emit_dir = os.path.join(state, "open"), os.path.join(state, "emitted")

    def step(batch: DataFrame, batch_id: int) -> None:
        clicks = with_batch(ad_clicks(batch)).select("batch_start", "event_time", "area")
        closed, seen = closed_intervals(spark, clicks, os.path.join(state, "waiting"), batch_id)
        counts, mark = event_time_minutes_step(closed, _greatest_event(spark, state, batch_id), delay_seconds)
        write_batch_partition(mark, os.path.join(state, "marks"), batch_id)
        watermark = F.lit(_greatest_event(spark, state, batch_id + 1)).cast("bigint") - delay_seconds * 1_000_000
        combined = _sum_minutes(latest_version(spark, open_dir, MINUTE_SCHEMA, batch_id).unionByName(counts)).persist()
        ended = F.coalesce(F.unix_micros("minute_start") + 60_000_000 <= watermark, F.lit(False))
        write_batch_partition(combined.where(ended), emit_dir, batch_id)
        write_batch_partition(combined.where(~ended), open_dir, batch_id)
        combined.unpersist()
        seen.unpersist()

    drain(run_foreach_batch(read_click_stream(spark, source, max_files_per_trigger), step, checkpoint))


def read_event_time_minutes(spark: SparkSession, state: str, delay_seconds: int = 600) -> DataFrame:
    """Totals per (minute, area): every emission, the windows still open, and the clicks of the newest interval."""
    emitted = read_versions(spark, os.path.join(state, "emitted"), MINUTE_SCHEMA).drop("batch_id")
    still_open = latest_version(spark, os.path.join(state, "open"), MINUTE_SCHEMA)
    waiting = latest_version(spark, os.path.join(state, "waiting"), MINUTE_CLICK_SCHEMA)
    newest, _ = event_time_minutes_step(waiting, _greatest_event(spark, state), delay_seconds)
    return _sum_minutes(emitted.unionByName(still_open).unionByName(newest))


def ad_clicks_event_time_minutes(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clicks per event-time minute and area, with late clicks (beyond a
    10-minute watermark) counted separately as dropped."""
    root = work_dir or new_work_dir(spark, "event-time-minutes")
    state = os.path.join(root, "state")
    run_event_time_minutes(spark, click_source(spark, base_dir), state, os.path.join(root, "checkpoint"))
    return read_event_time_minutes(spark, state)


# --- the click-fraud blacklist ------------------------------------------------

COUNT_KEYS = ["dt", "userid", "adid"]
BLACKLIST_CLICK_SCHEMA = "batch_start TIMESTAMP, day STRING, user_id STRING, ad_id STRING"


@dataclass(frozen=True)
class BlacklistState:
    """The tables of a blacklist stream in the folder ``path``, beside those that it starts from."""

    spark: SparkSession
    blocked: DataFrame           # userid
    initial_counts: DataFrame    # dt, userid, adid, count
    path: str
    rules: BlacklistRules = BlacklistRules()

    def folder(self, name: str) -> str:
        return os.path.join(self.path, name)

    def bans(self, before: int | None = None) -> DataFrame:
        """Banned users, with the start of the banning interval (null for those banned from the start)."""
        later = read_versions(self.spark, self.folder("bans"), BAN_SCHEMA, before).drop("batch_id")
        return self.blocked.select("userid", F.lit(None).cast("timestamp").alias("banned_at")).unionByName(later)

    def counts(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """The stored counts as of the start of batch ``before``, or after the last batch.

        The latest compacted snapshot (or the initial table) is combined with the batch
        versions written after it; each key keeps its latest version.  With ``of``, only
        its keys are looked up."""
        snapshots = read_versions(self.spark, self.folder("snapshots"), COUNT_SCHEMA, before)
        last = snapshots.agg(F.max("batch_id")).first()[0]
        base = snapshots.where(F.col("batch_id") == F.lit(last)) if last is not None else \
            self.initial_counts.select(*COUNT_KEYS, "count").withColumn("batch_id", F.lit(-1).cast("bigint"))
        versions = read_versions(self.spark, self.folder("counts"), COUNT_SCHEMA, before)
        every = base.unionByName(versions.where(F.col("batch_id") > (-1 if last is None else last)))
        return latest_by_key(every if of is None else every.join(of, COUNT_KEYS, "left_semi"), COUNT_KEYS)

    def after(self, clicks: DataFrame, before: int | None = None) -> tuple[DataFrame, DataFrame]:
        """New bans and new totals that ``clicks`` bring about."""
        keys = clicks.select(F.col("day").alias("dt"), F.col("user_id").alias("userid"), F.col("ad_id").alias("adid")).distinct()
        return blacklist_step(clicks, self.bans(before), self.counts(before, keys), self.rules)

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """The ban table and the stored counts, the newest interval included."""
        waiting = latest_version(self.spark, self.folder("waiting"), BLACKLIST_CLICK_SCHEMA)
        bans, totals = self.after(waiting)
        newest = totals.withColumn("batch_id", F.lit(1).cast("bigint"))
        counts = self.counts().withColumn("batch_id", F.lit(0).cast("bigint"))
        return self.bans().unionByName(bans), latest_by_key(counts.unionByName(newest), COUNT_KEYS)


def run_blacklist(state: BlacklistState, source: str | DataFrame, checkpoint: str,
                  max_files_per_trigger: int | None = None, compact_every: int = 20) -> None:
    """Run the blacklist over a click stream.

    Each micro-batch re-reads the ban list and the stored counts of the keys it
    touches, applies :func:`blacklist_step` to the intervals that have closed, and
    writes its new bans and the new absolute totals to its own batch partition.  Every
    ``compact_every`` batches the stored counts are compacted into a snapshot,
    so a batch reads one snapshot plus at most ``compact_every`` versions."""
    def step(batch: DataFrame, batch_id: int) -> None:
        clicks = with_batch(ad_clicks(batch), state.rules.batch_seconds).select("batch_start", "day", "user_id", "ad_id")
        closed, seen = closed_intervals(state.spark, clicks, state.folder("waiting"), batch_id)
        new_bans, totals = state.after(closed, before=batch_id)
        write_batch_partition(new_bans, state.folder("bans"), batch_id)
        write_batch_partition(totals, state.folder("counts"), batch_id)
        seen.unpersist()
        if (batch_id + 1) % compact_every == 0:
            write_batch_partition(state.counts(before=batch_id + 1), state.folder("snapshots"), batch_id)

    drain(run_foreach_batch(read_click_stream(state.spark, source, max_files_per_trigger), step, checkpoint))


def _blacklist_job(spark: SparkSession, base_dir: str, work_dir: str | None) -> tuple[DataFrame, DataFrame]:
    root = work_dir or new_work_dir(spark, "ad-click-blacklist")
    state = BlacklistState(spark, read_table(spark, base_dir, "blocked_users"),
                           read_table(spark, base_dir, "user_ad_daily_counts"), os.path.join(root, "state"))
    run_blacklist(state, click_source(spark, base_dir), os.path.join(root, "checkpoint"))
    return state.tables()


def ad_click_blacklist(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every banned user after the stream, with the start of the banning batch
    (null for users banned before the stream)."""
    return _blacklist_job(spark, base_dir, work_dir)[0]


def ad_click_daily_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The stored clicks per (day, user, ad) after the stream."""
    return _blacklist_job(spark, base_dir, work_dir)[1]


# --- sinks ----------------------------------------------------------------------

def publish_clicks(clicks: DataFrame, bootstrap_servers: str | None, topic: str, folder: str | None) -> None:
    """Write encoded clicks to a Kafka topic (value only, no key), or to a text
    folder standing for the topic when no brokers are given."""
    values = encode_click(clicks)
    if bootstrap_servers:
        values.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
            .option("topic", topic).save()
    else:
        values.write.mode("overwrite").text(folder)


def publish_ad_clicks(spark: SparkSession, base_dir: str, bootstrap_servers: str | None = None,
                      topic: str = "ad_clicks", work_dir: str | None = None) -> DataFrame:
    """Publish every accepted click as ``ts area city user ad `` and return what the topic holds."""
    folder = work_dir or new_work_dir(spark, f"topic-{topic}")
    clicks = ad_clicks(read_table(spark, base_dir, "ad_click_log"))
    publish_clicks(clicks, bootstrap_servers, topic, folder)
    if bootstrap_servers:
        return spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
            .option("subscribe", topic).load().select(F.col("value").cast("string").alias("value"))
    return spark.read.text(folder)


def ad_click_console_preview(spark: SparkSession, base_dir: str, rows: int = 10,
                             work_dir: str | None = None, show: bool = True) -> DataFrame:
    """Print the first ``rows`` clicks (in arrival order) of each micro-batch and
    keep them, tagged with their batch, in a folder that is returned."""
    root = work_dir or new_work_dir(spark, "console-preview")
    out = os.path.join(root, "out")

    def step(batch: DataFrame, batch_id: int) -> None:
        head = ad_clicks(batch).orderBy("arrival_ts", "record_id").limit(rows)
        if show:
            head.show(rows, truncate=False)
        write_batch_partition(head, out, batch_id)

    drain(run_foreach_batch(read_click_stream(spark, click_source(spark, base_dir)), step,
                            os.path.join(root, "checkpoint")))
    return spark.read.parquet(out)


# --- DuckDB statements of the stream results -------------------------------------

_STREAM_CLICKS_SQL = CLICKS_SQL

STREAM_BATCH_AD_COUNTS_SQL = _STREAM_CLICKS_SQL + """
SELECT to_timestamp(floor(epoch_us(arrival_ts) / 3000000) * 3) AS batch_start, ad_id, count(*)::BIGINT AS clicks
FROM clicks GROUP BY 1, 2
"""

TUMBLING_WINDOW_SQL = _STREAM_CLICKS_SQL + """
SELECT to_timestamp(floor(epoch_us(arrival_ts) / 6000000) * 6) AS window_start,
       to_timestamp(floor(epoch_us(arrival_ts) / 6000000) * 6 + 6) AS window_end, ad_id, count(*)::BIGINT AS clicks
FROM clicks GROUP BY 1, 2, 3
"""

SLIDING_WINDOW_SQL = _STREAM_CLICKS_SQL + """
, w AS (
  SELECT ad_id, floor(epoch_us(arrival_ts) / 3000000) * 3 - 3 * k AS s
  FROM clicks, (VALUES (0), (1), (2)) AS o(k)
)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 9) AS window_end, ad_id, count(*)::BIGINT AS clicks
FROM w GROUP BY s, ad_id
"""

STREAM_RUNNING_AD_COUNTS_SQL = _STREAM_CLICKS_SQL + """
SELECT ad_id, count(*)::BIGINT AS clicks,
       max(to_timestamp(floor(epoch_us(arrival_ts) / 3000000) * 3)) AS last_batch_start
FROM clicks GROUP BY ad_id
"""

REPEAT_CLICK_PAIRS_SQL = _STREAM_CLICKS_SQL + """
, c AS (SELECT *, floor(epoch_us(arrival_ts) / 5000000) AS iv FROM clicks)
SELECT to_timestamp(a.iv * 5) AS window_start, a.user_id, a.ad_id,
       a.record_id AS first_record_id, b.record_id AS second_record_id
FROM c a JOIN c b ON a.user_id = b.user_id AND a.ad_id = b.ad_id AND a.iv = b.iv AND a.record_id < b.record_id
"""

EVENT_TIME_MINUTES_SQL = _STREAM_CLICKS_SQL + """
, b AS (SELECT floor(epoch_us(arrival_ts) / 3000000) AS bk, max(ms) AS m FROM clicks GROUP BY 1)
, w AS (
  SELECT bk, max(m) OVER (ORDER BY bk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm FROM b
)
, tagged AS (
  SELECT c.area, floor(c.ms / 60000) * 60000 AS minute_ms,
         coalesce(floor(c.ms / 60000) * 60000 + 60000 <= w.wm, false) AS late
  FROM clicks c JOIN w ON floor(epoch_us(c.arrival_ts) / 3000000) = w.bk
)
SELECT make_timestamp(CAST(minute_ms AS BIGINT) * 1000) AS minute_start, area,
       count(*) FILTER (WHERE NOT late)::BIGINT AS clicks, count(*) FILTER (WHERE late)::BIGINT AS dropped_late
FROM tagged GROUP BY minute_ms, area
"""


def ad_clicks_custom_source(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parsed clicks ingested through the user-defined streaming source."""
    return ingest_click_files(spark, table_path(base_dir, "ad_click_log"), work_dir or new_work_dir(spark, "custom-source"))


def ingest_click_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Take in the click files that are new below ``path``, and return all clicks taken in so far."""
    from clickscope.streaming.custom_source import read_click_files
    out = os.path.join(root, "out")
    clicks = ad_clicks(read_click_files(spark, path))
    drain(run_foreach_batch(clicks, _versioned_sink(out), os.path.join(root, "checkpoint")))
    return read_versions(spark, out, "record_id BIGINT, arrival_ts TIMESTAMP, event_time TIMESTAMP, day STRING, "
                                     "area STRING, city STRING, user_id STRING, ad_id STRING").drop("batch_id")
