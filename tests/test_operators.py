"""Generic operators on small inputs, each bucket standing for one partition."""

from pyspark.sql import functions as F

from clickscope.operators import aggregates as A
from clickscope.operators import joins as J
from clickscope.operators import ranking as R
from clickscope.plans.exports import route_area
from clickscope.plans.products import city_remark

KV = [("a", 1, 0), ("a", 2, 0), ("b", 3, 0), ("b", 4, 1), ("b", 5, 1), ("a", 6, 1)]
KV_SCHEMA = "k STRING, v INT, bucket INT"


def as_dict(rows, key=0, value=1):
    return {r[key]: r[value] for r in rows}


def test_reduce_and_group_values(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4)], "k STRING, v INT")
    assert as_dict(A.reduce_by_key(df, ["k"], "v").collect()) == {"a": 6, "b": 4}
    assert as_dict(A.group_values(df, ["k"], "v").collect()) == {"a": [1, 2, 3], "b": [4]}


def test_group_values_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", 2)], "k STRING, v INT")
    assert as_dict(A.group_values(df, ["k"], "v").collect()) == {"a": [None, 2]}


def test_max_per_bucket_then_sum(spark):
    two = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("a", 3, 1), ("a", 4, 1)], KV_SCHEMA)
    assert as_dict(A.max_per_bucket_then_sum(two, ["k"], "bucket", "v", 0).collect()) == {"a": 6}
    kv = spark.createDataFrame(KV, KV_SCHEMA)
    assert as_dict(A.max_per_bucket_then_sum(kv, ["k"], "bucket", "v", 5).collect()) == {"a": 11, "b": 10}


def test_seeded_sum_by_key(spark):
    kv = spark.createDataFrame(KV, KV_SCHEMA)
    assert as_dict(A.seeded_sum_by_key(kv, ["k"], "bucket", F.col("v"), 5).collect()) == {"a": 19, "b": 22}
    assert as_dict(A.seeded_sum_by_key(kv, ["k"], "bucket", F.col("v"), 0).collect()) == {"a": 9, "b": 12}


def test_seeded_global_sum(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v INT")
    assert A.seeded_global_sum(df, F.col("v"), 0, 2).first()[0] == 10
    assert A.seeded_global_sum(df, F.col("v"), 10, 2).first()[0] == 40
    empty = spark.createDataFrame([], "v INT")
    assert A.seeded_global_sum(empty, None, 10, 4).first()[0] == 50


def test_integer_mean_truncates_toward_zero(spark):
    kv = spark.createDataFrame(KV, KV_SCHEMA)
    got = kv.groupBy("k").agg(A.integer_mean("v").alias("m")).collect()
    assert as_dict(got) == {"a": 3, "b": 4}
    neg = spark.createDataFrame([(-3,), (-4,)], "v BIGINT")
    assert neg.agg(A.integer_mean("v")).first()[0] == -3
    none = spark.createDataFrame([(None,)], "v BIGINT")
    assert none.agg(A.integer_mean("v")).first()[0] is None


def test_joins_and_cogroup(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k STRING, v INT")
    right = spark.createDataFrame([("a", 4), ("b", 5)], "k STRING, w INT")
    a = spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v INT")
    b = spark.createDataFrame([("a", 4), ("b", 5), ("c", 10), ("c", 7), ("c", None)], "k STRING, v INT")
    cg = {r.k: (r.left_values, r.right_values) for r in J.cogroup(a, b, "k", "v", "v").collect()}
    assert cg == {"a": ([1], [4]), "b": ([2], [5]), "c": ([], [None, 7, 10])}


def test_alignment(spark):
    c = spark.createDataFrame([("x", 2)], "k STRING, clicks INT")
    o = spark.createDataFrame([("y", 1)], "k STRING, orders INT")
    got = {r.k: (r.clicks, r.orders) for r in J.align_counts([c, o], "k").collect()}
    assert got == {"x": (2, 0), "y": (0, 1)}


def test_rank_keeps_ties_row_number_does_not(spark):
    df = spark.createDataFrame([("g", "w", 9), ("g", "x", 8), ("g", "y", 7), ("g", "z", 7)],
                               "g STRING, item STRING, n INT")
    assert R.rank_at_most(df, ["g"], "n", 3).count() == 4
    top = R.top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("item").asc()], 3).collect()
    assert [r.item for r in sorted(top, key=lambda r: r.position)] == ["w", "x", "y"]


def test_top_k_and_take_ordered(spark):
    df = spark.createDataFrame([(4,), (3,), (2,), (1,)], "v INT")
    assert [r.v for r in R.top_k(df, [F.col("v").asc()], 3).collect()] == [1, 2, 3]


def test_share_of_group(spark):
    df = spark.createDataFrame([("g", "a", 2), ("g", "b", 1)], "g STRING, c STRING, n INT")
    assert as_dict(R.share_of_group(df, ["g"], "n").select("c", "share_pct").collect()) == {"a": 66, "b": 33}


def test_city_remark(spark):
    def remark(counts):
        total = sum(counts.values())
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        entries = [(i + 1, name, n * 100 // total) for i, (name, n) in enumerate(ordered)]
        df = spark.createDataFrame([(entries, len(counts))],
                                   "e ARRAY<STRUCT<pos: INT, name: STRING, pct: BIGINT>>, n INT")
        return df.select(city_remark(F.col("e"), F.col("n"), "other")).first()[0]
    assert remark({"A": 3, "B": 2, "C": 1}) == "A 50%,B 33%,other 17%"
    assert remark({"A": 2, "B": 1}) == "A 66%,B 33%"
    assert remark({"A": 1}) == "A 100%"


def test_route_area(spark):
    df = spark.createDataFrame([("North Plain",)] * 3 + [("South Coast",), ("East Delta",), (None,)], "area STRING")
    got = df.groupBy(route_area(F.col("area")).alias("p")).count().collect()
    assert as_dict(got) == {0: 3, 1: 1, 2: 2}


def test_count_by_value_and_partition_max(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (4,)], "v INT")
    assert as_dict(A.count_by_value(df).collect()) == {1: 3, 4: 1}
    two = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "v INT, bucket INT")
    assert sorted(r["max"] for r in A.max_per_bucket(two, "bucket", "v").collect()) == [2, 4]


def test_group_rows(spark):
    words = spark.createDataFrame([("hello",), ("hi",), ("spark",)], "w STRING")
    got = {r.key: sorted(x.w for x in r.rows) for r in A.group_rows(words, F.substring("w", 1, 1)).collect()}
    assert got == {"h": ["hello", "hi"], "s": ["spark"]}


def test_hot_category_forms_agree(spark, data_root):
    """The one-pass count equals separate counts aligned by a union."""
    import os
    from clickscope.plans.behavior import behavior_records, category_action_counts
    recs = behavior_records(spark, os.path.join(data_root, "sf0.001"))
    one = sorted(category_action_counts(recs).collect())
    parts = [recs.where(F.col("action") == a).groupBy("category_id").agg(F.count(F.lit(1)).alias(a + "s"))
             for a in ("click", "cart", "buy")]
    aligned = J.align_counts(parts, "category_id").select("category_id", "clicks", "carts", "buys")
    assert sorted(aligned.collect()) == one
    assert sorted(category_action_counts(recs.repartition(7)).collect()) == one


def test_split_by_keys_sends_every_partner_to_the_first_part(spark):
    rows = spark.range(20000).selectExpr("id", "if(id % 7 = 0, null, cast(id as string)) as name")
    keys = spark.createDataFrame([(str(i),) for i in range(0, 20000, 50)] + [(None,)], "name string")
    some, rest = J.split_by_keys(rows, keys, "name")
    assert some.columns == rows.columns and some.unionAll(rest).distinct().count() == 20000
    assert rest.join(keys, "name").count() == 0 and some.join(keys, "name").count() == rows.join(keys, "name").count()
    assert some.where("name is not null").count() < 3000
    assert J.split_by_keys(rows, keys.limit(0), "name")[1].count() == 20000
