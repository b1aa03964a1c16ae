"""Streams against batch results, with input split over several files,
restarts from the checkpoint and a replayed batch."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from clickscope.plans.ads import BlacklistRules, blacklist_step
from clickscope.streaming import ad_streams as S
from clickscope.streaming import topics
from clickscope.streaming.runner import read_file_stream
from clickscope.streaming.word_stream import stream_word_count
from tests.oracle import compare, duck

T0 = dt.datetime(2026, 2, 27, 0, 0, 0, tzinfo=dt.timezone.utc)
CLICK_SCHEMA = "record_id BIGINT, arrival_ts TIMESTAMP, value STRING"


def click_files(spark, folder, batches):
    """Write one Parquet file per list of made-up (record_id, second, value) records."""
    for i, recs in enumerate(batches):
        rows = [(rid, T0 + dt.timedelta(seconds=sec), value) for rid, sec, value in recs]
        spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def files_of(folder):
    """Glob of the Parquet files written in the sub-folders of ``folder``."""
    return os.path.join(folder, "*", "*.parquet")


def record(user, ad, ms=1772150400000):
    """A made-up ad-click record for the test."""
    return f"{ms} North_Plain Town {user} {ad} "


def empty_state(spark, folder):
    return S.BlacklistState(spark, spark.createDataFrame([], "userid STRING"),
                            spark.createDataFrame([], "dt STRING, userid STRING, adid STRING, count BIGINT"), folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_over_split_files_with_restart_equals_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    log = spark.read.parquet(os.path.join(base, "ad_click_log.parquet"))
    hours = [r[0] for r in log.select(F.date_trunc("hour", "arrival_ts").alias("h")).distinct().orderBy("h").collect()]
    src, checkpoint = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    state = S.BlacklistState(spark, spark.read.parquet(os.path.join(base, "blocked_users.parquet")),
                             spark.read.parquet(os.path.join(base, "user_ad_daily_counts.parquet")), os.path.join(scratch, "state"))
    half = len(hours) // 2
    for i, h in enumerate(hours):
        part = log.where(F.date_trunc("hour", "arrival_ts") == F.lit(h))
        if i == half:
            S.run_blacklist(state, files_of(src), checkpoint, max_files_per_trigger=2, compact_every=3)
        part.coalesce(1).write.parquet(os.path.join(src, f"hour{i:04d}"))
    S.run_blacklist(state, files_of(src), checkpoint, max_files_per_trigger=4, compact_every=3)
    con = duck(base)
    from clickscope.plans.ads import AD_CLICK_BLACKLIST_SQL, AD_CLICK_DAILY_COUNTS_SQL
    bans, totals = state.tables()
    assert compare(bans, con, AD_CLICK_BLACKLIST_SQL) is None
    assert compare(totals, con, AD_CLICK_DAILY_COUNTS_SQL) is None


def test_replayed_batch_changes_nothing(spark, scratch):
    src = os.path.join(scratch, "src")
    click_files(spark, src, [[(i, 0, record("u1", "7")) for i in range(5)],
                             [(10 + i, 4, record("u1", "7")) for i in range(30)], [(50, 9, record("u2", "7"))]])
    state, ckpt = empty_state(spark, os.path.join(scratch, "state")), os.path.join(scratch, "ckpt")
    S.run_blacklist(state, files_of(src), ckpt, max_files_per_trigger=1)
    bans, counts = map(rows, state.tables())
    # Forget that the last batch was committed, so the restarted query runs it again.
    last_commit = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))[-1]
    os.remove(last_commit)
    crc = os.path.join(os.path.dirname(last_commit), f".{os.path.basename(last_commit)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    S.run_blacklist(state, files_of(src), ckpt, max_files_per_trigger=1)
    assert list(map(rows, state.tables())) == [bans, counts]
    assert [b[0] for b in bans] == ["u1"]
    assert [c[1:] for c in counts] == [("u1", "7", 5), ("u2", "7", 1)]


def test_results_do_not_depend_on_where_files_end(spark, scratch):
    """An interval whose clicks lie in two files, with a restart between them."""
    late = 1772150400000 - 900_000
    clicks = [(i, 1, record("u1", "7")) for i in range(20)] + [(20, 1, record("u3", "7", 1772150400000 + 700_000))]
    clicks += [(30 + i, 2, record("u1", "7")) for i in range(30)]
    clicks += [(90, 3, record("u1", "9")), (91, 4, record("u2", "9", late)), (92, 5, record("u2", "9"))]
    results = []
    for name, files in {"one": [clicks], "many": [clicks[:25], clicks[25:52], clicks[52:]]}.items():
        src, work = os.path.join(scratch, name), os.path.join(scratch, name + "-work")
        state = empty_state(spark, os.path.join(work, "bans"))
        for i, part in enumerate(files):
            click_files(spark, os.path.join(src, str(i)), [part])
            source = os.path.join(src, "*", "*", "*.parquet")
            S.run_blacklist(state, source, os.path.join(work, "bans-ck"))
            S.run_event_time_minutes(spark, source, os.path.join(work, "minutes"), os.path.join(work, "minutes-ck"))
        results.append([*map(rows, state.tables()), rows(S.read_event_time_minutes(spark, os.path.join(work, "minutes")))])
    assert results[0] == results[1]
    assert [b[0] for b in results[0][0]] == ["u1"] and sum(m[3] for m in results[0][2]) == 3


def test_windows_count_clicks_of_files_that_come_late(spark, scratch):
    src = os.path.join(scratch, "src")
    click_files(spark, src, [[(1, 600, record("u", "a"))], [(2, 0, record("u", "a"))], [(3, 1, record("u", "a"))]])
    S.run_window_counts(spark, files_of(src), os.path.join(scratch, "o"), os.path.join(scratch, "ck"), "6 seconds",
                        max_files_per_trigger=1)
    assert sorted(r.clicks for r in S.read_window_counts(spark, os.path.join(scratch, "o")).collect()) == [1, 2]


def test_topic_records_keep_their_ids_over_a_restart(spark, scratch):
    stamp = T0.replace(tzinfo=None)
    src, out, bad, ck = (os.path.join(scratch, n) for n in ("src", "out", "bad", "ck"))
    top = (1 << 48) - 1
    parts = [[("t", 0, 5, stamp, None, record("u", "a")), ("t", 1, 5, stamp, "k", record("u", "a")), ("T", 0, 6, stamp, None, "x")],
             [("t", 0, 9, stamp, None, None), ("t", 32767, top, stamp, None, record("v", "b")), ("t", 1, 7, stamp, None, "short")]]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, topics.TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(src, str(i)))
        stream = read_file_stream(spark, files_of(src), topics.TOPIC_SCHEMA)
        topics.run_topic_clicks(topics.as_click_records(stream, "t"), out, bad, ck)
    assert rows(topics.read_topic_clicks(spark, out).select("partition", "offset", "user_id")) == \
        [(0, 5, "u"), (1, 5, "u"), (32767, top, "v")]
    assert rows(spark.read.parquet(bad).select("partition", "offset")) == [(0, 9), (1, 7)]


def test_click_jobs_run_on_a_topic(spark, scratch):
    part = [("t", p, 3, T0.replace(tzinfo=None), None, record("u", "a")) for p in range(3)]
    spark.createDataFrame(part, topics.TOPIC_SCHEMA).write.parquet(os.path.join(scratch, "src", "0"))
    stream = topics.as_click_records(read_file_stream(spark, files_of(os.path.join(scratch, "src")), topics.TOPIC_SCHEMA), "t")
    state = empty_state(spark, os.path.join(scratch, "state"))
    S.run_blacklist(state, stream, os.path.join(scratch, "ck"))
    assert rows(state.tables()[1]) == [("2026-02-27", "u", "a", 3)]


def _step(spark, batches, rules=BlacklistRules(), stored=None):
    rows = []
    for b, n in enumerate(batches):
        rows += [(T0 + dt.timedelta(seconds=3 * b), "2026-02-27", "u", "ad1")] * n
    clicks = spark.createDataFrame(rows, "batch_start TIMESTAMP, day STRING, user_id STRING, ad_id STRING")
    banned = spark.createDataFrame([], "userid STRING")
    stored = stored or spark.createDataFrame([], "dt STRING, userid STRING, adid STRING, count BIGINT")
    bans, totals = blacklist_step(clicks, banned, stored, rules)
    return bans.collect(), totals.collect()


def test_batch_threshold_bans_and_is_not_stored(spark):
    bans, totals = _step(spark, [29, 30, 1])
    assert [b.banned_at for b in bans] == [T0.replace(tzinfo=None) + dt.timedelta(seconds=3)]
    assert [t["count"] for t in totals] == [29]


def test_daily_threshold_bans_when_reached(spark):
    bans, totals = _step(spark, [20, 20, 5], BlacklistRules(daily_threshold=40))
    assert [b.banned_at for b in bans] == [T0.replace(tzinfo=None) + dt.timedelta(seconds=3)]
    assert [t["count"] for t in totals] == [40]


def test_batch_and_running_counts(spark, scratch):
    src = os.path.join(scratch, "src")
    click_files(spark, src, [[(1, 0, record("u", "a")), (2, 1, record("u", "a")), (3, 1, record("u", "b"))],
                             [(4, 3, record("u", "a"))]])
    out, ck = os.path.join(scratch, "b"), os.path.join(scratch, "bck")
    S.run_window_counts(spark, files_of(src), out, ck, "3 seconds", max_files_per_trigger=1)
    per_batch = {(r.window_start.second, r.ad_id): r.clicks for r in S.read_window_counts(spark, out).collect()}
    assert per_batch == {(0, "a"): 2, (0, "b"): 1, (3, "a"): 1}
    out2, ck2 = os.path.join(scratch, "r"), os.path.join(scratch, "rck")
    S.run_running_counts(spark, files_of(src), out2, ck2, max_files_per_trigger=1)
    from clickscope.streaming.runner import read_versions
    v = read_versions(spark, out2, "ad_id STRING, clicks BIGINT, last_batch_start TIMESTAMP").collect()
    assert {(r.batch_id, r.ad_id): r.clicks for r in v} == {(0, "a"): 2, (0, "b"): 1, (1, "a"): 3, (1, "b"): 1}


def test_sliding_windows(spark, scratch):
    src = os.path.join(scratch, "src")
    click_files(spark, src, [[(1, 0, record("u", "a")), (2, 1, record("u", "a")), (3, 3, record("u", "a"))]])
    out, ck = os.path.join(scratch, "o"), os.path.join(scratch, "ck")
    S.run_window_counts(spark, files_of(src), out, ck, "9 seconds", "3 seconds")
    got = {int((r.window_start - T0.replace(tzinfo=None)).total_seconds()): r.clicks
           for r in S.read_window_counts(spark, out).collect()}
    assert got == {-6: 2, -3: 3, 0: 3, 3: 1}


def test_word_stream_picks_each_file_once(spark, scratch):
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    for i, text in enumerate(["a b  a", "b\tc a", ""]):
        with open(os.path.join(watched, f"f{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
    work = os.path.join(scratch, "work")
    got = {r.word: r["count"] for r in stream_word_count(spark, watched, work).collect()}
    assert got == {"a": 3, "b": 1, "b\tc": 1}
    with open(os.path.join(watched, "f9.txt"), "w", encoding="utf-8") as fh:
        fh.write("c\n")
    again = {r.word: r["count"] for r in stream_word_count(spark, watched, work).collect()}
    assert again == {"a": 3, "b": 1, "b\tc": 1, "c": 1}


def test_word_stream_takes_small_files_together(spark, scratch):
    watched, work = os.path.join(scratch, "watched"), os.path.join(scratch, "work")
    os.makedirs(watched)
    for i in range(5):
        with open(os.path.join(watched, f"f{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(f"all w{i}\n")
    got = {r.word: r["count"] for r in stream_word_count(spark, watched, work).collect()}
    assert got == {"all": 5, **{f"w{i}": 1 for i in range(5)}}
    assert len([f for f in os.listdir(os.path.join(work, "out")) if f.startswith("batch_id=")]) == 1


def test_interval_job_stops_and_drains(spark, scratch):
    from clickscope.sources.lines import ad_clicks
    from clickscope.streaming.runner import read_click_stream, run_foreach_batch, stop_gracefully, write_batch_partition
    src = os.path.join(scratch, "src")
    click_files(spark, src, [[(i, i % 4, record("u", "a")) for i in range(6)], [(10, 7, record("u", "b"))]])
    out, ck = os.path.join(scratch, "o"), os.path.join(scratch, "ck")

    def build(available_now):
        clicks = ad_clicks(read_click_stream(spark, files_of(src), 1))
        return run_foreach_batch(clicks, lambda b, i: write_batch_partition(b, out, i), ck,
                                 available_now=available_now, processing_time="1 second")

    query = build(False)
    query.processAllAvailable()
    stop_gracefully(spark, query, lambda: build(True))
    back = spark.read.parquet(out)
    assert back.count() == 7
    assert back.select("record_id").distinct().count() == 7


def split_log_by_hour(spark, base, folder):
    log = spark.read.parquet(os.path.join(base, "ad_click_log.parquet"))
    hour = F.date_trunc("hour", "arrival_ts")
    hours = [r[0] for r in log.select(hour.alias("h")).distinct().orderBy("h").collect()]
    for i, h in enumerate(hours):
        log.where(hour == F.lit(h)).coalesce(1).write.parquet(os.path.join(folder, f"hour{i:04d}"))
    return files_of(folder)


def test_multi_batch_streams_equal_batch_sql(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    src = split_log_by_hour(spark, base, os.path.join(scratch, "src"))
    con = duck(base)
    S.run_event_time_minutes(spark, src, os.path.join(scratch, "etm"), os.path.join(scratch, "etm-ck"),
                             max_files_per_trigger=3)
    counts = S.read_event_time_minutes(spark, os.path.join(scratch, "etm"))
    assert compare(counts, con, S.EVENT_TIME_MINUTES_SQL) is None
    emitted = spark.read.parquet(os.path.join(scratch, "etm", "emitted"))
    assert emitted.select("batch_id").distinct().count() > 1
    S.run_window_counts(spark, src, os.path.join(scratch, "tw"), os.path.join(scratch, "tw-ck"), "6 seconds",
                        max_files_per_trigger=3)
    assert compare(S.read_window_counts(spark, os.path.join(scratch, "tw")), con, S.TUMBLING_WINDOW_SQL) is None
    S.run_repeat_pairs(spark, src, os.path.join(scratch, "rp"), os.path.join(scratch, "rp-ck"),
                       max_files_per_trigger=3)
    from clickscope.streaming.runner import read_versions
    pairs = read_versions(spark, os.path.join(scratch, "rp"), "window_start TIMESTAMP, user_id STRING, ad_id STRING, "
                          "first_record_id BIGINT, second_record_id BIGINT").drop("batch_id")
    assert compare(pairs, con, S.REPEAT_CLICK_PAIRS_SQL) is None


def test_custom_source_reads_a_file_once_whatever_its_name(spark, scratch):
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    for name, ids in (("m", [1, 2]), ("a", [3]), ("z", [4])):
        click_files(spark, os.path.join(src, name), [[(i, i, record("u", "a")) for i in ids]])
        found = S.ingest_click_files(spark, src, work)
        assert sorted(r.record_id for r in found.collect()) == list(range(1, max(ids) + 1))
