"""Inputs at the edge of what the jobs accept. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from clickscope.operators.aggregates import int_div
from clickscope.operators.components import connected_components
from clickscope.plans.flow import product_session_components
from clickscope.plans.users import user_age_average
from clickscope.sources.lines import parse_ad_click_values
from tests.conftest import write_tables


@pytest.mark.parametrize("a, b, expected", [
    (299999999, 10000000, 29), (-299999999, 10000000, -29), (7, 0, None), (0, 3000001, 0), (9, 3, 3)])
def test_integer_division_truncates(spark, a, b, expected):
    row = spark.createDataFrame([(a, b)], "a bigint, b bigint").select(int_div(F.col("a"), F.col("b"))).first()
    assert row[0] == expected


def test_long_chain_of_products_is_one_component(spark, scratch):
    visits = [(f"s{i}", p) for i in range(130) for p in (i, i + 1)] + [("alone", 500)]
    write_tables(spark, scratch, {"visit_actions": (visits, "session_id string, click_product_id bigint")})
    found = {r["product_id"]: r["component"] for r in product_session_components(spark, scratch).collect()}
    assert found == {**dict.fromkeys(range(131), 0), 500: 500}


def test_components_ignore_loops_and_nulls(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (5, 4), (4, 3), (3, 5), (5, 4)], "a int, b int")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(3, 3), (4, 3), (5, 3)}


def test_event_time_out_of_range_is_quarantined(spark):
    rows = [(1, "99999999999999999 a b u ad "), (2, "1772150400000 a b u ad ")]
    records = spark.createDataFrame(rows, "record_id bigint, value string").withColumn("arrival_ts", F.current_timestamp())
    reasons = {r["record_id"]: r["reject_reason"] for r in parse_ad_click_values(records).collect()}
    assert reasons == {1: "bad_time", 2: None}


def test_mean_age_of_no_records(spark, scratch):
    write_tables(spark, scratch, {"user_json_lines": ([], "file_path string, line_no long, value string")})
    assert [tuple(r) for r in user_age_average(spark, scratch).collect()] == [(0, None)]


def test_mean_age_can_be_written(spark, scratch):
    lines = [("a", i, f'{{"username": "u{i}", "age": {age}}}') for i, age in enumerate([40, 31, -20, "null"])]
    write_tables(spark, scratch, {"user_json_lines": (lines, "file_path string, line_no long, value string")})
    out = os.path.join(scratch, "mean")
    user_age_average(spark, scratch).write.parquet(out)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(3, 17)]
