"""Reusable column expressions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge white space, Unicode-aware (the (?U) flag makes \s match all Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INTEGER = r"^-?[0-9]+$"


_REGEX_META = set(".$|()[]{}^?*+\\")


def split_fields(col: Column | str, separator: str) -> Column:
    """Split on a literal separator into an array, keeping empty fields.

    A single ordinary character is passed as is, which the JVM splits without
    compiling a pattern per row; longer separators are quoted."""
    c = F.col(col) if isinstance(col, str) else col
    if len(separator) == 1 and separator not in _REGEX_META:
        return F.split(c, separator, -1)
    return F.split(c, "\\Q" + separator + "\\E", -1)


_SPARE = "\u0001"  # stand-in for a multi-character separator, used only on rows without it


class Fields:
    """Positional fields of a delimited text column, split once per row.

    A single ordinary character is split on directly, which the JVM does
    without a regular expression.  A longer separator is first replaced by a
    control character and split on that; rows that already contain that
    character fall back to a quoted-pattern split, so the result is exact.
    With ``ignore_trailing_empty`` one empty field after a trailing separator
    is dropped."""

    def __init__(self, col: Column | str, separator: str, ignore_trailing_empty: bool = False):
        c = F.col(col) if isinstance(col, str) else col
        if len(separator) == 1 and separator not in _REGEX_META:
            arr = F.split(c, separator, -1)
        else:
            fast = F.split(F.replace(c, F.lit(separator), F.lit(_SPARE)), _SPARE, -1)
            arr = F.when(c.contains(_SPARE), F.split(c, "\\Q" + separator + "\\E", -1)).otherwise(fast)
        if ignore_trailing_empty:
            arr = drop_trailing_empty(arr)
        self.array = arr

    def bind(self, name: str = "_fields") -> Column:
        """The field array as a named column; select it once, then use :meth:`of`."""
        return self.array.alias(name)

    @staticmethod
    def of(name: str, index: int) -> Column:
        return F.get(F.col(name), index)

    @staticmethod
    def count_of(name: str) -> Column:
        return F.size(F.col(name))


def drop_trailing_empty(fields: Column) -> Column:
    """Drop one empty field left by a trailing separator."""
    n = F.size(fields)
    return F.when((n > 0) & (F.get(fields, n - 1) == F.lit("")), F.slice(fields, 1, n - 1)) \
        .otherwise(fields)


def is_click(click_product_id: str = "click_product_id") -> Column:
    """A visit row is a click when its product id is greater than -1 (null
    for a null id).  Kept as a plain comparison so it is pushed into the scan."""
    return F.col(click_product_id) > F.lit(-1)


def trim_space(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def search_keyword(col: str = "search_keyword") -> Column:
    """Keyword trimmed of edge white space; null, empty and the text 'null' give null."""
    k = trim_space(F.col(col))
    return F.when(F.col(col).isNull() | (k == "") | (k == "null"), F.lit(None)).otherwise(k)


def has_list(col: str) -> Column:
    """An id list is present when it is not null, not empty and not the text 'null'."""
    c = F.col(col)
    return F.coalesce((c != "") & (c != "null"), F.lit(False))


def id_items(col: str) -> Column:
    """Parse a comma-separated id list into ARRAY<BIGINT>: items trimmed,
    non-integers dropped, an absent list gives an empty array."""
    parts = F.split(F.coalesce(F.col(col), F.lit("")), ",", -1)
    trimmed = F.transform(parts, lambda x: trim_space(x))
    kept = F.filter(trimmed, lambda x: x.rlike(_INTEGER))
    return F.filter(F.transform(kept, lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())


def utc_day_from_millis(ms: Column) -> Column:
    """UTC calendar day (yyyy-MM-dd) of epoch milliseconds, independent of the session zone."""
    days = F.floor(ms / F.lit(86_400_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def day_of_text(col: str) -> Column:
    """First ten characters of a yyyy-MM-dd HH:mm:ss text."""
    return F.substring(F.col(col), 1, 10)


_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$"


def time_of_text(col: str) -> Column:
    """A UTC ``yyyy-MM-dd HH:mm:ss`` text, with or without ``.SSS``, as a timestamp; null for any other text."""
    stamp = F.try_to_timestamp(F.concat(F.col(col), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSS] xx"))
    return F.when(F.col(col).rlike(_TIME_TEXT), stamp)


def valid_day(col: str) -> Column:
    """The first ten characters of a time text if they are a calendar date (yyyy-MM-dd), else null."""
    day = day_of_text(col)
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(day).isNotNull(), day)
