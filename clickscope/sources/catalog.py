"""Catalog tables loaded from tab-delimited files.

Tables are staged as tab-delimited text (with a null marker distinct from
the text "null" and from empty text), then a database and tab-delimited
catalog tables are defined and loaded from the staged files with
``INSERT OVERWRITE``, so a rerun replaces rows instead of adding to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Stands for null in the files. A control character, so that no text such as "null" or "\\N" is taken for it.
NULL_MARKER = "\x1a"
TSV_OPTIONS = {
    "sep": "\t",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _options_sql() -> str:
    def q(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"{k} {q(v)}" for k, v in TSV_OPTIONS.items())


def write_tsv(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)
    return path


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**TSV_OPTIONS).schema(schema).csv(path)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def define_tsv_table(spark: SparkSession, database: str, name: str, schema_ddl: str, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({schema_ddl}) USING csv "
              f"OPTIONS ({_options_sql()}) LOCATION '{location}'")


def load_tsv_table(spark: SparkSession, database: str, name: str, staged: str, schema_ddl: str) -> None:
    """Replace the table's rows with those of the staged files."""
    read_tsv(spark, staged, schema_ddl).createOrReplaceTempView("_staged_load")
    spark.sql(f"INSERT OVERWRITE TABLE `{database}`.`{name}` SELECT * FROM _staged_load")
    spark.catalog.dropTempView("_staged_load")


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str = "shop") -> list[str]:
    """Stage, define and load each table; returns the database's table names."""
    create_database(spark, database, os.path.join(root, f"{database}.db"))
    for name, df in tables.items():
        ddl = _ddl(df)
        staged = write_tsv(df, os.path.join(root, "staged", name))
        define_tsv_table(spark, database, name, ddl, os.path.join(root, f"{database}.db", name))
        load_tsv_table(spark, database, name, staged, ddl)
    return [t.name for t in spark.catalog.listTables(database)]
