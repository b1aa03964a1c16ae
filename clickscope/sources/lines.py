"""Parsers that turn raw log lines into typed records.

Each parser returns one DataFrame with a ``reject_reason`` column (null for
accepted lines); :func:`accepted` and :func:`rejected` split it, and
:func:`quarantine` writes the rejected lines with their file, line number (or
record id) and reason to a folder.  Parsing is pure column arithmetic, so it
runs the same on a batch table and on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import Fields, utc_day_from_millis

BEHAVIOR_SEPARATOR = "------"
AD_CLICK_SEPARATOR = " "
ACCESS_LOG_SEPARATOR = " "
_INTEGER = r"^[+-]?[0-9]+$"
_ZONE = r"^[+-][0-9]{4}$"


def _reason(*cases: tuple[Column, str], accept: Column | None = None) -> Column:
    """First matching reject label, null for an accepted line.

    ``accept`` is an exact, cheaper test of acceptance on the raw text; the
    labelled cases are then evaluated only for rejected lines.  Filters on the
    reason are pushed into the scan, so this keeps the common path to a few
    literal string searches per line."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(None).cast("string"))
    if accept is None:
        return expr
    return F.when(accept, F.lit(None).cast("string")).otherwise(expr)


def _field_count(value: Column, separator: str, ignore_trailing_empty: bool = False) -> Column:
    seps = (F.length(value) - F.length(F.replace(value, F.lit(separator), F.lit("")))) / F.lit(len(separator))
    n = (seps + F.lit(1)).cast("int")
    if ignore_trailing_empty:
        n = n - value.endswith(separator).cast("int")
    return n


def _nth(value: Column, separator: str, index: int) -> Column:
    """0-based field by two literal ``substring_index`` searches (single-character separators)."""
    return F.substring_index(F.substring_index(value, separator, index + 1), separator, -1)


class _Bound:
    """Field access on an already selected field array."""

    def __init__(self, name: str):
        self.name = name
        self.count = Fields.count_of(name)

    def get(self, index: int) -> Column:
        return Fields.of(self.name, index)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed: DataFrame, key_columns: list[str | Column], raw_column: str = "value") -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()) \
        .select(*key_columns, raw_column, "reject_reason")


def quarantine(parsed: DataFrame, key_columns: list[str], path: str) -> str:
    """Write rejected lines to ``path`` (replacing earlier output there)."""
    rejected(parsed, key_columns).write.mode("overwrite").parquet(path)
    return path


# --- behaviour log ---------------------------------------------------------

def parse_behavior(lines: DataFrame) -> DataFrame:
    """Behaviour log lines split on '------'.

    Accepted: at least six fields and a non-empty category (field 2).  One
    empty field after a trailing separator is ignored.  Fields are kept as
    text, untrimmed; field 1 is read as a UTC ``dd/MM/yyyy HH:mm:ss.SSSSSS``.
    """
    parts = lines.select("file_path", "line_no", "value",
                         Fields("value", BEHAVIOR_SEPARATOR, ignore_trailing_empty=True).bind("_f"))
    get = _Bound("_f").get
    stamp = F.try_to_timestamp(F.concat(get(1), F.lit(" +0000")), F.lit("dd/MM/yyyy HH:mm:ss.SSSSSS xx"))
    return parts.select(
        "file_path", "line_no", "value",
        get(0).alias("day"),
        stamp.alias("event_time"),
        get(2).alias("category_id"),
        get(3).alias("user_id"),
        get(5).alias("action"),
        get(6).alias("extra"),
        _reason((F.size("_f") < 6, "short"), (get(2) == "", "empty_category"),
                accept=(_field_count(F.col("value"), BEHAVIOR_SEPARATOR, True) >= 6)
                & (F.split_part(F.col("value"), F.lit(BEHAVIOR_SEPARATOR), F.lit(3)) != "")).alias("reject_reason"),
    )


# --- ad-click records -------------------------------------------------------

#: Epoch milliseconds of the years 1 to 9999, which a timestamp can hold.
EVENT_MILLIS = (-62135596800000, 253402300799999)


def _event_millis(text: Column) -> Column:
    """An integer within the range of timestamps, else null."""
    ms = F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
    return F.when(ms.between(*EVENT_MILLIS), ms)


def parse_ad_click_values(records: DataFrame) -> DataFrame:
    """Ad-click records ``ts_ms area city user ad `` split on single spaces.

    Accepted: fields 0-4 exist, user and ad are non-empty and field 0 is an
    integer (epoch milliseconds) of a year from 1 to 9999.  Works on batch and streaming input.
    """
    parts = records.select("record_id", "arrival_ts", "value",
                           Fields("value", AD_CLICK_SEPARATOR, ignore_trailing_empty=True).bind("_f"))
    f = _Bound("_f")
    ms_text = f.get(0)
    ms = _event_millis(ms_text)
    return parts.select(
        "record_id", "arrival_ts", "value",
        F.timestamp_millis(ms).alias("event_time"),
        utc_day_from_millis(ms).alias("day"),
        f.get(1).alias("area"),
        f.get(2).alias("city"),
        f.get(3).alias("user_id"),
        f.get(4).alias("ad_id"),
        _reason((f.count < 5, "short"),
                (f.get(3) == "", "empty_user"),
                (f.get(4) == "", "empty_ad"),
                (ms.isNull(), "bad_time"), accept=_ad_click_ok(F.col("value"))).alias("reject_reason"),
    )


def _ad_click_ok(v: Column) -> Column:
    f0 = F.substring_index(v, AD_CLICK_SEPARATOR, 1)
    return (_field_count(v, AD_CLICK_SEPARATOR, True) >= 5) & (_nth(v, AD_CLICK_SEPARATOR, 3) != "") \
        & (_nth(v, AD_CLICK_SEPARATOR, 4) != "") & _event_millis(f0).isNotNull()


def ad_clicks(records: DataFrame) -> DataFrame:
    """Accepted, typed clicks of the ad-click log."""
    return accepted(parse_ad_click_values(records)).drop("value")


# --- web access log ---------------------------------------------------------

def parse_access(lines: DataFrame) -> DataFrame:
    """Access log lines split on single spaces.

    Accepted: seven or eight fields, field 3 ``dd/MM/yyyy:HH:mm:ss`` and field
    4 a ``+HHMM``/``-HHMM`` zone; both combine into the request instant.
    """
    parts = lines.select("file_path", "line_no", "value", Fields("value", ACCESS_LOG_SEPARATOR).bind("_f"))
    f = _Bound("_f")
    zone_ok = F.coalesce(f.get(4).rlike(_ZONE), F.lit(False))
    stamp = F.when(zone_ok, F.try_to_timestamp(F.concat_ws(" ", f.get(3), f.get(4)),
                                               F.lit("dd/MM/yyyy:HH:mm:ss xx")))
    return parts.select(
        "file_path", "line_no", "value",
        f.get(0).alias("ip"), f.get(1).alias("ident"), f.get(2).alias("user"),
        stamp.alias("request_time"),
        f.get(5).alias("method"), f.get(6).alias("path"), f.get(7).alias("protocol"),
        _reason((~f.count.isin(7, 8), "field_count"), (~zone_ok, "bad_zone"),
                (stamp.isNull(), "bad_time"), accept=_access_ok(F.col("value"))).alias("reject_reason"),
    )


def _access_ok(v: Column) -> Column:
    f3, f4 = _nth(v, ACCESS_LOG_SEPARATOR, 3), _nth(v, ACCESS_LOG_SEPARATOR, 4)
    stamp = F.try_to_timestamp(F.concat_ws(" ", f3, f4), F.lit("dd/MM/yyyy:HH:mm:ss xx"))
    return _field_count(v, ACCESS_LOG_SEPARATOR).isin(7, 8) & f4.rlike(_ZONE) & stamp.isNotNull()


def access_requests(lines: DataFrame) -> DataFrame:
    return accepted(parse_access(lines)).drop("value")


# --- JSON Lines user records -----------------------------------------------

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_user_json(lines: DataFrame) -> DataFrame:
    """JSON Lines with a fixed schema. A line must be one JSON object and nothing else;
    ``age`` is kept only when it is a JSON integer, ``username`` only when it is a string.

    The reader stops where a value ends. Text behind it shows only when the line stands
    inside brackets, and since it could begin with a closing one, inside two kinds of them."""
    in_list = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<struct<username:variant,age:bigint>>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"line":'), "value", F.lit("}")), "struct<line:struct<age:bigint>>", STRICT_JSON)
    parsed = lines.select("file_path", "line_no", "value", in_list.alias("_list"), in_object["line"].isNotNull().alias("_object"))
    record = F.get("_list", F.lit(0))
    one_object = F.coalesce(F.col("_object") & (F.size("_list") == 1) & record.isNotNull(), F.lit(False))
    is_text = F.schema_of_variant(record["username"]) == "STRING"
    return parsed.select(
        "file_path", "line_no", "value",
        F.when(is_text, F.try_variant_get(record["username"], "$", "string")).alias("username"), record["age"].alias("age"),
        _reason((~one_object, "not_json_object")).alias("reject_reason"),
    )


def user_records(lines: DataFrame) -> DataFrame:
    return accepted(parse_user_json(lines)).drop("value")


# --- plain text files ------------------------------------------------------

def read_whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per file: its path and whole content."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))
