"""Approximate jobs within their error bounds of exact answers, and the
fraud scores, custom source and record-column mean against direct forms."""

import os

import pytest

from clickscope.plans import ads, approx, users
from clickscope.streaming import ad_streams
from tests.oracle import compare, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_users_per_category(spark, base):
    got = {r.category_id: r.users for r in approx.approx_distinct_users_per_category(spark, base).collect()}
    exact = duck(base).sql("""SELECT click_category_id, count(DISTINCT user_id) FROM visit_actions
        WHERE click_product_id > -1 AND click_category_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {k for k, _ in exact}
    for k, n in exact:
        assert abs(got[k] - n) <= 0.05 * n


def test_daily_unique_visitors(spark, base):
    got = {(r.day, r.area): r.visitors for r in approx.approx_daily_unique_visitors(spark, base).collect()}
    exact = duck(base).sql("""SELECT substr(action_time, 1, 10), coalesce(c.area, 'unknown'), count(DISTINCT user_id)
        FROM visit_actions v LEFT JOIN city_info c ON v.city_id = c.city_id WHERE user_id IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(d, a) for d, a, _ in exact}
    for d, a, n in exact:
        assert abs(got[(d, a)] - n) <= 0.05 * n


def test_keyword_heavy_hitters(spark, base):
    got = {r.keyword: r.searches for r in approx.approx_keyword_heavy_hitters(spark, base).collect()}
    con = duck(base)
    kw = "nullif(nullif(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g'), ''), 'null')"
    exact = dict(con.sql(f"SELECT {kw}, count(*) FROM visit_actions WHERE {kw} IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n


def test_session_length_percentiles(spark, base):
    got = {r.percentile: r.actions for r in approx.approx_session_length_percentiles(spark, base).collect()}
    lengths = sorted(n for (n,) in duck(base).sql(
        "SELECT count(*) FROM visit_actions GROUP BY session_id").fetchall())
    s = len(lengths)
    for p in (0.5, 0.9, 0.99):
        v = got[p]
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo - 0.01 * s <= p * s <= hi + 0.01 * s


def test_fraud_scores_flag_bursts(spark, base):
    scores = ads.click_fraud_scores(spark, base)
    rows = scores.collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)
    clicks = ads.parsed_clicks(spark, base).groupBy("user_id").count()
    assert sorted((r.user_id, r.clicks) for r in rows) == sorted(tuple(r) for r in clicks.collect())
    top = max(rows, key=lambda r: r.max_burst)
    assert top.score >= max(r.score for r in rows if r.max_burst <= 2 and not r.blocked)


def test_custom_source_equals_batch_parse(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert compare(ad_streams.ad_clicks_custom_source(spark, base), duck(base), ads.PARSE_AD_CLICKS_SQL) is None


def test_mean_age_sql_and_column_forms_agree(spark, base):
    a = users.user_age_average(spark, base).first()
    b = users.user_age_average_column(spark, base).first()
    assert (a.n, a.avg_age) == (b.n, b.avg_age)
