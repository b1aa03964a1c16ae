"""Loading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VISIT_COLUMNS = [
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def visit_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visit_actions")


def product_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_info")


def city_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_info")
