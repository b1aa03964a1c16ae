"""Navigation through the visit log: page-to-page conversion, page
importance and product co-click components.

Consecutive visits come from :func:`clickscope.operators.sequences.with_next`,
which splits each user's history into hourly chunks so a crawler account
does not serialise the whole job on one task.  The iterative graph jobs cut
their lineage with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.components import connected_components
from clickscope.operators.sequences import with_next
from clickscope.session import checkpoint_root
from clickscope.sources.tables import visit_actions

PAGE_CONVERSION_SQL = """
WITH v AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY user_id ORDER BY action_time, page_id NULLS LAST) AS next_page
  FROM visit_actions WHERE user_id IS NOT NULL
), hops(from_page, to_page) AS (VALUES (1::BIGINT, 2::BIGINT), (2::BIGINT, 3::BIGINT))
SELECT h.from_page, h.to_page,
       (SELECT count(*) FROM v WHERE page_id = h.from_page AND next_page = h.to_page)::BIGINT AS hops,
       (SELECT count(*) FROM v WHERE page_id = h.from_page)::BIGINT AS visits,
       CASE WHEN (SELECT count(*) FROM v WHERE page_id = h.from_page) = 0 THEN NULL
            ELSE (SELECT count(*) FROM v WHERE page_id = h.from_page AND next_page = h.to_page)::DOUBLE
                 / (SELECT count(*) FROM v WHERE page_id = h.from_page) END AS rate
FROM hops h
"""

PRODUCT_SESSION_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT session_id, click_product_id AS product_id FROM visit_actions WHERE click_product_id > -1
), links AS (
  SELECT DISTINCT a.product_id AS src, b.product_id AS dst FROM pairs a JOIN pairs b USING (session_id)
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS product_id, min(dst) AS component FROM reach GROUP BY src
"""


def user_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_actions(spark, base_dir).where(F.col("user_id").isNotNull()) \
        .select("user_id", "action_time", "page_id")


def page_conversion(spark: SparkSession, base_dir: str, path: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Single-hop conversion along ``path``: hops (p_i -> p_i+1 immediately, per user)
    over all visits of p_i; one row per requested hop."""
    wanted = spark.createDataFrame([(int(a), int(b)) for a, b in zip(path, path[1:])],
                                   "from_page BIGINT, to_page BIGINT")
    paired = with_next(user_visits(spark, base_dir), "user_id", "action_time", "page_id", "next_page")
    from_pages = sorted({int(p) for p in path[:-1]})
    per_pair = paired.where(F.col("page_id").isin(from_pages)) \
        .groupBy("page_id", "next_page").agg(F.count(F.lit(1)).alias("n"))
    visits = per_pair.groupBy(F.col("page_id").alias("from_page")).agg(F.sum("n").alias("visits"))
    hops = per_pair.select(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"),
                           F.col("n").alias("hops"))
    out = wanted.join(F.broadcast(hops), ["from_page", "to_page"], "left") \
        .join(F.broadcast(visits), "from_page", "left")
    h = F.coalesce(F.col("hops"), F.lit(0)).cast("bigint")
    v = F.coalesce(F.col("visits"), F.lit(0)).cast("bigint")
    return out.select("from_page", "to_page", h.alias("hops"), v.alias("visits"),
                      F.when(v > 0, h.cast("double") / v.cast("double")).alias("rate"))


def page_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted edges p -> q between each user's consecutive visits with known pages."""
    paired = with_next(user_visits(spark, base_dir), "user_id", "action_time", "page_id", "next_page")
    return paired.where(F.col("page_id").isNotNull() & F.col("next_page").isNotNull()) \
        .groupBy(F.col("page_id").alias("src"), F.col("next_page").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("w"))


def page_rank(spark: SparkSession, base_dir: str, damping: float = 0.85,
              tol: float = 1e-12, max_iter: int = 400, checkpoint_every: int = 5) -> DataFrame:
    """PageRank of the page graph by power iteration, dangling mass spread evenly.

    The dangling mass is routed through one virtual node: every page without
    out-edges links to it with weight 1, and it links to every page with
    weight damping / N.  Each iteration is then a single join of the edges
    with the ranks plus one aggregation by destination, and the ranks feed
    the next iteration once, so iterations chain lazily; lineage is cut with a
    reliable checkpoint every ``checkpoint_every`` iterations, where the L1
    change is tested against ``tol``.  The fixed point equals that of the
    usual formulation, and real pages' ranks sum to 1 there."""
    checkpoint_root(spark)
    # The edge list is computed once (it needs the pass over all visits) and reused below.
    edges = page_edges(spark, base_dir).checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    pages = edges.select(F.col("src").alias("page_id")).union(edges.select(F.col("dst").alias("page_id"))) \
        .distinct()
    nodes = pages.join(out_w.select(F.col("src").alias("page_id"), F.lit(True).alias("has_out")),
                       "page_id", "left") \
        .select("page_id", F.lit(False).alias("virtual"), F.coalesce("has_out", F.lit(False)).alias("has_out")) \
        .checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page_id BIGINT, rank DOUBLE")
    d = float(damping)
    real = edges.join(out_w, "src").select(
        "src", F.lit(False).alias("src_virtual"), "dst", F.lit(False).alias("dst_virtual"),
        (F.lit(d) * F.col("w") / F.col("out")).alias("m"))
    to_virtual = nodes.where(~F.col("has_out")).select(
        F.col("page_id").alias("src"), F.lit(False).alias("src_virtual"),
        F.lit(0).cast("bigint").alias("dst"), F.lit(True).alias("dst_virtual"), F.lit(1.0).alias("m"))
    from_virtual = nodes.select(
        F.lit(0).cast("bigint").alias("src"), F.lit(True).alias("src_virtual"),
        F.col("page_id").alias("dst"), F.lit(False).alias("dst_virtual"), F.lit(d / n).alias("m"))
    links = real.unionByName(to_virtual).unionByName(from_virtual).checkpoint()
    teleport = nodes.select(F.col("page_id").alias("dst"), F.col("virtual").alias("dst_virtual"),
                            F.lit((1 - d) / n).alias("c"))
    dangling_share = nodes.where(~F.col("has_out")).count() / n
    ranks = nodes.select("page_id", "virtual", F.lit(1.0 / n).alias("rank")).unionByName(
        spark.createDataFrame([(0, True, float(dangling_share))], "page_id BIGINT, virtual BOOLEAN, rank DOUBLE"))
    it = 0
    while it < max_iter:
        prev = ranks
        for _ in range(checkpoint_every):
            contrib = links.join(ranks.select(F.col("page_id").alias("src"), F.col("virtual").alias("src_virtual"),
                                              "rank"), ["src", "src_virtual"]) \
                .select("dst", "dst_virtual", (F.col("rank") * F.col("m")).alias("c"))
            ranks = contrib.unionByName(teleport).groupBy("dst", "dst_virtual").agg(F.sum("c").alias("rank")) \
                .select(F.col("dst").alias("page_id"), F.col("dst_virtual").alias("virtual"), "rank")
            it += 1
        ranks = ranks.checkpoint()
        delta = ranks.alias("a").join(prev.alias("b"), ["page_id", "virtual"]) \
            .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"page ranks still change after {max_iter} iterations; allow more, or lower the damping")
    return ranks.where(~F.col("virtual")).select("page_id", "rank")


def product_session_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of products linked by being clicked in one session.

    Each product is linked to the smallest one of every session that clicked it. No
    product pairs are materialised, so a session with many products costs one row per
    product."""
    pairs = visit_actions(spark, base_dir).where(F.col("click_product_id") > -1) \
        .select("session_id", F.col("click_product_id").alias("product_id")).distinct()
    first = pairs.groupBy("session_id").agg(F.min("product_id").alias("first"))
    links = connected_components(pairs.join(first, "session_id").select("product_id", "first"))
    return pairs.select("product_id").distinct() \
        .join(links.withColumnRenamed("node", "product_id"), "product_id", "left") \
        .select("product_id", F.coalesce("component", "product_id").alias("component"))
