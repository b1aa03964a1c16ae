"""Written layouts: user buckets, routed folders, the catalog and text/sequence round trips."""

import os

from pyspark.sql import functions as F

from clickscope.plans import daily_load, exports, words
from clickscope.sources.catalog import load_tables


def test_user_buckets_hold_each_user_once(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "buckets")
    got = exports.visits_by_user_buckets(spark, base, n=5, out_dir=out)
    visits = spark.read.parquet(os.path.join(base, "visit_actions.parquet"))
    assert got.groupBy("user_id").count().where(F.col("count") > 1).count() == 0
    assert got.agg(F.sum("rows")).first()[0] == visits.count()
    assert {r.bucket for r in got.collect()} <= set(range(5))
    folders = sorted(d for d in os.listdir(out) if d.startswith("bucket="))
    assert 1 <= len(folders) <= 5
    back = spark.read.parquet(out).drop("bucket")
    assert back.exceptAll(visits).count() == 0 and visits.exceptAll(back).count() == 0
    null_users = got.where(F.col("user_id").isNull()).collect()
    assert len(null_users) == (1 if visits.where(F.col("user_id").isNull()).count() else 0)


def test_routed_export_folders(spark, data_root, scratch):
    out = os.path.join(scratch, "routed")
    got = exports.area_routed_export(spark, os.path.join(data_root, "sf0.001"), out_dir=out)
    parts = {r.area: r.partition for r in got.collect()}
    assert parts.get("North Plain", 0) == 0 and parts.get("South Coast", 1) == 1
    assert all(p == 2 for a, p in parts.items() if a not in ("North Plain", "South Coast"))
    assert set(os.listdir(out)) >= {f"partition={p}" for p in set(parts.values())}


def test_catalog_lists_tables_and_rerun_replaces(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    root = os.path.join(scratch, "cat")
    first = exports.load_visit_catalog(spark, base, database="shop_test", root=root).count()
    again = exports.load_visit_catalog(spark, base, database="shop_test", root=root).count()
    assert first == again == spark.read.parquet(os.path.join(base, "visit_actions.parquet")).count()
    names = {t.name for t in spark.catalog.listTables("shop_test")}
    assert names >= {"visit_actions", "product_info", "city_info"}


def test_text_export_replaces_earlier_output(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "text")
    first = sorted(r.value for r in words.export_word_counts_text(spark, base, out).collect())
    second = sorted(r.value for r in words.export_word_counts_text(spark, base, out).collect())
    assert first == second and all(v.startswith("(") and v.endswith(")") for v in first)


VISIT_SCHEMA = ("date string, user_id long, session_id string, page_id long, action_time string, search_keyword string, "
                "click_category_id long, click_product_id long, order_category_ids string, order_product_ids string, "
                "pay_category_ids string, pay_product_ids string, city_id long")


def visit(date, time, keyword=None):
    return (date, 1, "s", 2, time, keyword, -1, -1, None, None, None, None, 3)


def test_catalog_keeps_texts_that_look_like_null(spark, scratch):
    texts = ["\\N", "", "null", None, "a\tb", '"', "\\", " x "]
    visits = spark.createDataFrame([visit("2026-02-01", str(i), t) for i, t in enumerate(texts)], VISIT_SCHEMA)
    load_tables(spark, {"odd_visits": visits}, os.path.join(scratch, "cat"), "shop_texts")
    found = spark.table("shop_texts.odd_visits").collect()
    assert [r["search_keyword"] for r in sorted(found, key=lambda r: r["action_time"])] == texts


def test_deliveries_can_be_loaded_again_and_in_any_order(spark, scratch):
    days = {"2026-02-01": ["2026-02-01 10:00:00", "2026-02-01 10:00:00", "2026-02-01 11:00:00"],
            "2026-02-02": ["2026-02-01 09:00:00", "2026-02-02 09:00:00", "2026-02-30 09:00:00", "soon"]}
    results = []
    for name, order in {"once": sorted(days), "again": [*sorted(days, reverse=True), *sorted(days)]}.items():
        table, apart = os.path.join(scratch, name), os.path.join(scratch, name + "-apart")
        for date in order:
            daily_load.load_delivery(spark.createDataFrame([visit(date, t) for t in days[date]], VISIT_SCHEMA), table, apart)
        results.append(sorted((r["action_day"], r["date"], r["action_time"]) for r in daily_load.read_days(spark, table).collect()))
        assert sorted(r["action_time"] for r in spark.read.parquet(apart).collect()) == ["2026-02-30 09:00:00", "soon"]
    assert results[0] == results[1] and [r[0] for r in results[0]] == ["2026-02-01"] * 3 + ["2026-02-02"]
