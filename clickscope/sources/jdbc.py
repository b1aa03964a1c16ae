"""Relational tables over JDBC, with connection details from the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Append rows, creating the table if absent; never overwrite.

    ``column_types`` (e.g. ``"product_name VARCHAR(4000)"``) sizes text columns
    when the table is created.  The writer batches inserts per partition, one
    connection per task."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Read a table; with a numeric partition column the read is split over ``partitions`` tasks."""
    if partition_column and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def product_roundtrip(spark: SparkSession, products: DataFrame, url: str, table: str,
                      properties: dict[str, str]) -> DataFrame:
    """Append the product table (names sized to the longest one) and read it back."""
    from pyspark.sql import functions as F
    longest = products.agg(F.max(F.length("product_name")), F.max(F.length("extend_info"))).first()
    name_len = max(int(longest[0] or 1), 1)
    info_len = max(int(longest[1] or 1), 1)
    append_table(products.select("product_id", "product_name", "extend_info"), url, table, properties,
                 f"product_name VARCHAR({name_len}), extend_info VARCHAR({info_len})")
    return read_table(spark, url, table, properties)
