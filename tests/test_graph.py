"""Graph jobs against brute-force answers on small visit logs built here."""

import numpy as np

from clickscope.plans.flow import page_conversion, page_rank, product_session_components
from tests.conftest import write_tables

VISIT_SCHEMA = ("date STRING, user_id BIGINT, session_id STRING, page_id BIGINT, action_time STRING, "
                "search_keyword STRING, click_category_id BIGINT, click_product_id BIGINT, "
                "order_category_ids STRING, order_product_ids STRING, pay_category_ids STRING, "
                "pay_product_ids STRING, city_id BIGINT")


def visit(user, session, page, time, product=-1):
    """A made-up visit row for the test."""
    return ("2026-02-01", user, session, page, time, None, -1 if product < 0 else 1, product,
            None, None, None, None, 1)


def test_page_conversion_counts_real_hops(spark, scratch):
    rows = [visit(1, "s1", p, f"2026-02-01 0{i}:00:00") for i, p in enumerate([1, 2, 3, 4])]
    rows += [visit(2, "s2", p, f"2026-02-01 0{i}:00:00") for i, p in enumerate([1, 3])]
    rows += [visit(3, "s3", p, f"2026-02-01 0{i}:00:00") for i, p in enumerate([1, 2, 1])]
    rows += [visit(None, "s4", 1, "2026-02-01 00:00:00")]
    base = write_tables(spark, scratch, {"visit_actions": (rows, VISIT_SCHEMA)})
    got = {(r.from_page, r.to_page): (r.hops, r.visits, r.rate) for r in page_conversion(spark, base).collect()}
    assert got == {(1, 2): (2, 4, 0.5), (2, 3): (1, 2, 0.5)}


def test_page_conversion_hour_chunks_are_stitched(spark, scratch):
    rows = [visit(1, "s", 1, "2026-02-01 00:59:59"), visit(1, "s", 9, "2026-02-01 05:00:00"),
            visit(1, "s", 2, "2026-02-01 05:00:01"), visit(1, "s", 3, "2026-02-02 00:00:00")]
    base = write_tables(spark, scratch, {"visit_actions": (rows, VISIT_SCHEMA)})
    got = {(r.from_page, r.to_page): (r.hops, r.visits, r.rate)
           for r in page_conversion(spark, base, (1, 2, 3, 4)).collect()}
    assert got == {(1, 2): (0, 1, 0.0), (2, 3): (1, 1, 1.0), (3, 4): (0, 1, 0.0)}
    got = {(r.from_page, r.to_page): r.visits for r in page_conversion(spark, base, (7, 8)).collect()}
    assert got == {(7, 8): 0}


def brute_page_rank(edges, damping=0.85):
    nodes = sorted({p for e in edges for p in e})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = (1 - damping) / n + damping * (contrib + dangling / n)
    return dict(zip(nodes, r))


def test_page_rank_matches_power_iteration(spark, scratch):
    seqs = {1: [1, 2, 3, 1, 2, None, 4], 2: [2, 2, 5], 3: [3, 1]}
    rows, edges = [], []
    for user, pages in seqs.items():
        for i, p in enumerate(pages):
            rows.append(visit(user, f"s{user}", p, f"2026-02-01 {i:02d}:00:00"))
        edges += [(a, b) for a, b in zip(pages, pages[1:]) if a is not None and b is not None]
    base = write_tables(spark, scratch, {"visit_actions": (rows, VISIT_SCHEMA)})
    got = {r.page_id: r.rank for r in page_rank(spark, base).collect()}
    want = brute_page_rank(edges)
    assert set(got) == set(want)
    for p in want:
        assert abs(got[p] - want[p]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark, scratch):
    clicks = [("s1", 5), ("s1", 3), ("s2", 3), ("s2", 9), ("s3", 7), ("s4", 8), ("s4", 8), ("s5", 11), ("s5", 9)]
    rows = [visit(1, s, 1, "2026-02-01 00:00:00", p) for s, p in clicks]
    base = write_tables(spark, scratch, {"visit_actions": (rows, VISIT_SCHEMA)})
    got = {r.product_id: r.component for r in product_session_components(spark, base).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 11: 3, 7: 7, 8: 8}
