"""Parsers on hand-made odd lines (made up for the test): short lines,
trailing separators, empty fields, doubled spaces and broken JSON."""

import datetime as dt
import os

from clickscope.functions.udfs import register_int_mean
from clickscope.plans.text_index import word_positions
from clickscope.sources.lines import (
    accepted, parse_access, parse_ad_click_values, parse_behavior, parse_user_json, read_whole_files, rejected, user_records,
)

SEP = "------"


def lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                                 "file_path STRING, line_no BIGINT, value STRING")


def test_behavior_fields_and_reasons(spark):
    good = SEP.join(["2026-02-01", "01/02/2026 00:33:10.637024", "12", "u1", "t", "click", "x"])
    trailing = SEP.join(["d", "bad time", "13", "u2", "t", "cart"]) + SEP
    five_and_trailing = SEP.join(["d", "t", "14", "u3", "t"]) + SEP
    empty_cat = SEP.join(["d", "t", "", "u4", "t", "buy"])
    df = parse_behavior(lines(spark, [good, trailing, five_and_trailing, empty_cat, ""]))
    ok = {r.line_no: r for r in accepted(df).collect()}
    assert sorted(ok) == [1, 2]
    assert ok[1].event_time == dt.datetime(2026, 2, 1, 0, 33, 10, 637024)
    assert (ok[1].category_id, ok[1].user_id, ok[1].action, ok[1].extra) == ("12", "u1", "click", "x")
    assert ok[2].event_time is None and ok[2].extra is None and ok[2].action == "cart"
    reasons = {r.line_no: r.reject_reason for r in rejected(df, ["line_no"]).collect()}
    assert reasons == {3: "short", 4: "empty_category", 5: "short"}


def test_ad_click_records(spark):
    rows = [(1, dt.datetime(2026, 2, 27), "1772150547526 East_Delta Town 111 28 "),
            (2, dt.datetime(2026, 2, 27), "17721x0547526 East_Delta Town 111 28 "),
            (3, dt.datetime(2026, 2, 27), "1772150547526 East_Delta Town 111 "),
            (4, dt.datetime(2026, 2, 27), ""),
            (5, dt.datetime(2026, 2, 27), "1772150547526 East_Delta Town  28")]
    df = parse_ad_click_values(spark.createDataFrame(rows, "record_id BIGINT, arrival_ts TIMESTAMP, value STRING"))
    ok = accepted(df).collect()
    assert [r.record_id for r in ok] == [1]
    assert ok[0].day == "2026-02-27" and ok[0].area == "East_Delta" and ok[0].ad_id == "28"
    reasons = {r.record_id: r.reject_reason for r in rejected(df, ["record_id"]).collect()}
    assert reasons == {2: "bad_time", 3: "short", 4: "short", 5: "empty_user"}


def test_access_lines(spark):
    vals = ["192.0.2.1 - - 01/02/2026:03:53:42 +0000 GET /a",
            "192.0.2.1 - - 01/02/2026:03:53:42 -0130 get /b HTTP/1.1",
            "192.0.2.1 - -  01/02/2026:03:53:42 +0000 GET /c",
            "192.0.2.1 - - 01/02/2026:03:53:42 UTC GET /d",
            "short line"]
    df = parse_access(lines(spark, vals))
    ok = {r.line_no: r for r in accepted(df).collect()}
    assert sorted(ok) == [1, 2]
    assert ok[2].request_time == dt.datetime(2026, 2, 1, 5, 23, 42) and ok[2].protocol == "HTTP/1.1"
    assert ok[2].method == "get" and ok[1].protocol is None


def test_user_json(spark):
    vals = ['{"username":"a","age":40}', '{"age":"30","username":"b"}', '{"username":"c","age":',
            '[1, 2]', '{"age":-4,"extra":1}', '{"username":"d","age":null}']
    df = parse_user_json(lines(spark, vals))
    ok = {r.line_no: (r.username, r.age) for r in accepted(df).collect()}
    assert ok == {1: ("a", 40), 2: ("b", None), 5: (None, -4), 6: ("d", None)}


def test_only_whole_json_objects_are_accepted(spark):
    lines = ['{"username":"a","age":3}', ' {"age":-7,"x":[1]} ', '{"username":12,"age":"3"}', '{"username":"a","age":3.0}', "{}",
             '{"username":"a"} x', "{'username':'a'}", '{"username":"a"}]', '{"username":"a"}}', '{"a":1},{"b":2}', '[{}]', "null", "3",
             "", '{"username":"a"', '{"age":NaN}']
    table = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_path string, line_no long, value string")
    found = {r["line_no"]: (r["username"], r["age"]) for r in user_records(table).collect()}
    assert found == {0: ("a", 3), 1: (None, -7), 2: (None, None), 3: ("a", None), 4: (None, None)}


def test_words_are_numbered_through_whole_files(spark, scratch):
    texts = {"a.txt": "one  two\n\none\ttwo one\n", "b.txt": "\n \n", "c.txt": "one"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    found = {(r["word"], os.path.basename(r["file_path"])): (r["occurrences"], r["positions"])
             for r in word_positions(read_whole_files(spark, scratch)).collect()}
    assert found == {("one", "a.txt"): (2, [1, 4]), ("two", "a.txt"): (1, [2]), ("one\ttwo", "a.txt"): (1, [3]), ("one", "c.txt"): (1, [1])}


def test_integer_mean_in_sql(spark):
    mean = register_int_mean(spark)
    spark.createDataFrame([("a", -3, 3), ("a", -4, None), ("a", None, None), ("b", None, None), ("c", 7, 1)],
                          "k string, v int, w long").createOrReplaceTempView("numbers")
    found = spark.sql(f"SELECT k, {mean}(v) AS v, {mean}(w) AS w, {mean}(v, w) AS merged FROM numbers GROUP BY k").collect()
    assert {r["k"]: (r["v"], r["w"]) for r in found} == {"a": (-3, 3), "b": (None, None), "c": (7, 1)}
