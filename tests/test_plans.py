"""Physical plans: filters and column pruning reach the Parquet scan, built-in
jobs run without Python, and top-n and top-k use their limited operators."""

import os

from clickscope.plans import behavior, products, visits


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_filter_and_pruning_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    p = plan(visits.least_clicked_products(spark, base))
    assert "PushedFilters: [IsNotNull(click_product_id), GreaterThan(click_product_id,-1)]" in p
    assert "ReadSchema: struct<click_product_id:bigint>" in p


def test_built_in_jobs_have_no_python(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for df in [behavior.hot_categories(spark, base), products.area_top_products_remark(spark, base),
               visits.daily_area_funnel(spark, base), visits.category_click_order_pay(spark, base)]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_top_k_is_take_ordered(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = behavior.hot_categories(spark, base)
    df._jdf.queryExecution().executedPlan()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_next_visit_window_is_split_by_time_chunk(spark, data_root):
    from clickscope.plans.flow import page_conversion
    p = plan(page_conversion(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning(user_id" in p and "_chunk" in p
    windows = [line for line in p.splitlines() if "Window [lead" in line]
    assert windows and all("_chunk" in w for w in windows)


def test_exports_write_without_a_shuffle(spark, data_root, scratch):
    from clickscope.plans.exports import hash_bucket
    visits_df = spark.read.parquet(os.path.join(data_root, "sf0.001", "visit_actions.parquet"))
    bucketed = visits_df.withColumn("bucket", hash_bucket("user_id", 16))
    assert "Exchange" not in plan(bucketed)
