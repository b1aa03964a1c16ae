"""Exact groups of near-duplicate documents by a metric-space join under Jaccard distance.

The distance of two sets, one minus their Jaccard similarity, obeys the triangle
inequality. Almost all pairs of texts lie at distance one, though, where it excludes
nothing. The space is therefore divided twice:

1. Into regions. Counting over all documents shows which shingles a set has alone. With
   too many of these it is linked with nothing, which settles most sets. The others meet
   on their rarest shingles by an equality join; those connected that way form a region.
2. Within a region, into Voronoi cells around pivots: up to 63 sets of the region.
   Every set is compared with the pivots. Most sets of a large region are then known to
   hang together. Only a set outside that part can still have an undiscovered link. It is
   sent to every cell that the triangle inequality lets it reach, and compared there.

All comparisons are exact, and every pair of linked sets ends in one group. Equal sets
take part once, and no step gathers a region in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.kept import release, released_after
from clickscope.llm.shingles import shingle_set
from clickscope.llm.storage import stored, temporary_tables
from clickscope.operators.components import connected_components
from clickscope.operators.joins import split_by_keys
from clickscope.sources.tables import read_table

#: As many as fit the bits of a positive long.
PIVOTS = 63
#: Sets of one region that are compared with the pivots in one task.
COMPARED_TOGETHER = 1000
#: Shingles of the documents that are taken together before anything is exchanged.
CHUNK_SHINGLES = 500_000
#: Shingles, about, that are counted in one task.
COUNTED_TOGETHER = 1_000_000
#: Stands for more than one owner of a shingle. A chunk has at most as many sets.
SEVERAL = np.uint16(65535)


def set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def least_shared(size: int, percent: int) -> int:
    """How many shingles a set of ``size`` shares at least with every set that it is linked with."""
    return -(-percent * size // 100)


def packed(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as differences, first bytes first, so that a codec finds the zeros."""
    return np.diff(ascending, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().cumsum(dtype=np.uint32)


def counted_chunks(docs: DataFrame, words: int) -> DataFrame:
    """Chunks of documents (``id``, ``text``) of bounded size, and which shingles their sets have alone.

    One row of a chunk lists its documents (``ids``, ``sets``, ``sizes``, in ``firsts`` the place of
    the smallest id of every different set, and the number of ``parts`` its shingles fall into).
    The others, one for each part, name in ``alone`` the set of every shingle that no other has.

    Shingles are only exchanged, never written: each once a chunk, as the upper half of its hash
    and the set that has it, or ``SEVERAL``. So one of very many documents takes one entry a chunk.
    """
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = letters // (8 * COUNTED_TOGETHER) + 1

    def rows(number: int, ids: list[int], sets: list[np.ndarray]) -> Iterator[dict]:
        order = sorted(range(len(ids)), key=ids.__getitem__)
        ids, sets = [ids[i] for i in order], [sets[i] for i in order]
        names = [set_id(s) for s in sets]
        firsts = list({name: i for i, name in reversed(list(enumerate(names))) if len(sets[i])}.values())
        place = np.array([TaskContext.get().partitionId(), number, *ids], np.int64)
        chunk = int.from_bytes(blake2b(place.tobytes(), digest_size=8).digest(), "big", signed=True)
        listed = {"chunk": chunk, "bucket": chunk % buckets, "ids": ids, "sets": names, "sizes": [len(s) for s in sets],
                  "firsts": firsts, "parts": 0}
        if not firsts:
            yield listed
            return
        shingles = np.concatenate([sets[i] for i in firsts])
        owners = np.repeat(np.arange(len(firsts), dtype=np.uint16), [len(sets[i]) for i in firsts])
        shingles, first, count = np.unique(shingles, return_index=True, return_counts=True)
        owners = np.where(count > 1, SEVERAL, owners[first])
        bucket = shingles % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        held, begins = np.unique(bucket[order], return_index=True)
        yield {**listed, "parts": len(held)}
        for which, part in zip(held.tolist(), np.split(order, begins[1:])):
            yield {"chunk": chunk, "bucket": which, "owners": owners[part].tobytes(),
                   "shingles": packed((shingles[part] >> np.uint64(32)).astype(np.uint32))}

    @released_after
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        ids, sets, held, number = [], [], 0, 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids.append(doc.as_py())
                sets.append(shingle_set(text.as_py(), words))
                held += len(sets[-1])
                if held >= CHUNK_SHINGLES or len(ids) == SEVERAL:
                    yield pa.RecordBatch.from_pylist(list(rows(number, ids, sets)), schema)
                    ids, sets, held, number = [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_pylist(list(rows(number, ids, sets)), schema)

    def alone(table: pa.Table) -> pa.Table:
        listed, shown = table.filter(pc.is_null(table["shingles"])), table.filter(pc.is_valid(table["shingles"]))
        owners = [np.frombuffer(o, np.uint16) for o in shown["owners"].to_pylist()]
        _, first, count = np.unique(np.concatenate([np.zeros(0, np.uint32), *map(unpacked, shown["shingles"].to_pylist())]),
                                    return_index=True, return_counts=True)
        single = np.zeros(sum(map(len, owners)), bool)
        single[first[count == 1]] = True
        parts = np.split(single, np.cumsum([len(o) for o in owners])[:-1])
        found = pa.table({"chunk": shown["chunk"], "alone": pa.array(
            [np.sort(o[s & (o != SEVERAL)]).tobytes() for o, s in zip(owners, parts)], pa.binary())})
        return pa.concat_tables([listed.select(["chunk", *members]), found], promote_options="default")

    members = {"ids": pa.list_(pa.int64()), "sets": pa.list_(pa.binary()), "sizes": pa.list_(pa.int64()),
               "firsts": pa.list_(pa.int32()), "parts": pa.int32()}
    schema = pa.schema({"chunk": pa.int64(), "bucket": pa.int64(), "shingles": pa.binary(), "owners": pa.binary(), **members})
    listing = "ids array<long>, sets array<binary>, sizes array<long>, firsts array<int>, parts int"
    return stored(docs.select("id", "text")
                  .mapInArrow(chunks, f"chunk long, bucket long, shingles binary, owners binary, {listing}")
                  .groupBy("bucket").applyInArrow(alone, f"chunk long, {listing}, alone binary"), "counted-chunks")


def sharing_documents(chunks: DataFrame, percent: int) -> DataFrame:
    """``id`` of the documents that share enough shingles with others to be linked with one.

    Most texts share far too few and need no comparison. Of equal sets, the smallest id stays.
    """

    @released_after
    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if len(row["alone"]) != row["parts"]:
                    raise RuntimeError("the documents came in another order when a lost task ran again; write them first")
                single = np.bincount(np.frombuffer(b"".join(row["alone"]), np.uint16), minlength=len(row["firsts"]))
                yield pa.RecordBatch.from_arrays([pa.array(
                    [row["ids"][i] for i, n in zip(row["firsts"], single.tolist())
                     if row["sizes"][i] - n >= least_shared(row["sizes"][i], percent)], pa.int64())], names=["id"])

    single = chunks.where("alone is not null").groupBy("chunk").agg(F.collect_list("alone").alias("alone"))
    return (chunks.where("parts > 0").select("chunk", "ids", "sizes", "firsts", "parts").join(single, "chunk", "left")
            .withColumn("alone", F.coalesce("alone", F.array())).drop("chunk").mapInArrow(sharing, "id long").distinct())


def regions_of(sets: DataFrame, percent: int) -> DataFrame:
    """(node, region) for those of the different ``sets`` (node, shingles) that meet others.

    Each set shows its rarest shingles, as many as it may lack in a linked set and one
    more. In one order for all, two linked sets have one of these in common.
    """
    total = sets.agg(F.sum(F.octet_length("shingles") / 8)).first()[0] or 0
    chunks, buckets = int(total // CHUNK_SHINGLES) + 1, int(total // COUNTED_TOGETHER) + 1
    dealt = sets.select(F.pmod("node", F.lit(chunks)).alias("chunk"), "node", "shingles")

    def counted(table: pa.Table) -> pa.Table:
        shingles, count = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64), return_counts=True)
        bucket = shingles % np.uint64(buckets)
        held = np.unique(bucket)
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(held), pa.int64()), "bucket": held.astype(np.int64),
                         "shingles": pa.array([shingles[bucket == b].tobytes() for b in held], pa.binary()),
                         "counts": pa.array([count[bucket == b].tobytes() for b in held], pa.binary())})

    def summed(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        _, place = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.bincount(place, np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)).astype(np.int64)[place]
        sums = np.split(sums, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"chunk": table["chunk"], "shingles": pa.array([p[n > 1].tobytes() for p, n in zip(parts, sums)], pa.binary()),
                         "counts": pa.array([n[n > 1].tobytes() for n in sums], pa.binary())})

    def shown(members: pa.Table, frequent: pa.Table) -> pa.Table:
        """Sets of the chunk that meet, as (node, root), and one of them for every shingle shown."""
        known = np.frombuffer(b"".join(frequent["shingles"].to_pylist()), np.uint64)
        order = np.argsort(known)
        known, counts = known[order], np.frombuffer(b"".join(frequent["counts"].to_pylist()), np.int64)[order]
        keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for node, raw in zip(members["node"].to_pylist(), members["shingles"].to_pylist()):
            shingles = np.frombuffer(raw, np.uint64)
            common = np.flatnonzero(np.isin(shingles, known, assume_unique=True))
            room = len(common) - least_shared(len(shingles), percent) + 1
            if room > 0:
                found = shingles[common]
                keys.append(found[np.lexsort((found, counts[np.searchsorted(known, found)]))[:room]])
                nodes.append(np.full(len(keys[-1]), node))
        all_nodes = np.concatenate(nodes)
        held, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        links = np.unique(np.stack([all_nodes, all_nodes[first][place]]), axis=1)
        links = links[:, links[0] != links[1]]
        return pa.table({"key": pa.array([*held.view(np.int64).tolist(), *[None] * links.shape[1]], pa.int64()),
                         "node": np.concatenate([all_nodes[first], links[0]]),
                         "root": pa.array([*[None] * len(held), *links[1].tolist()], pa.int64())})

    frequent = (dealt.groupBy("chunk").applyInArrow(counted, "chunk long, bucket long, shingles binary, counts binary")
                .groupBy("bucket").applyInArrow(summed, "chunk long, shingles binary, counts binary"))
    met = stored(dealt.groupBy("chunk").cogroup(frequent.groupBy("chunk"))
                 .applyInArrow(shown, "key long, node long, root long"), "shown-shingles")
    root = F.min("node").over(Window.partitionBy("key"))
    edges = (met.where("key is not null").select("node", root.alias("root")).where("node <> root")
             .unionAll(met.where("key is null").select("node", "root")))
    return connected_components(edges).select("node", F.col("component").alias("region"))


def compare(held: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of ``others`` with the at most 63 sets ``held`` for the same region and part.

    Both have region, part, set and shingles; ``held`` also has ``place``. Adds the places of
    linked sets as bits of ``links``, their ids as ``partners``, and all distances as ``away``.
    """

    @released_after
    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, names, sizes, keys, owners, fresh = None, [], [], [], [], False
        for batch in batches:
            rows = []
            for region, part, place, name, raw in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = np.frombuffer(raw, np.uint64)
                if (region, part) != group:
                    group, names, sizes, keys, owners = (region, part), [], [], [], []
                if place is not None:
                    names.append(name)
                    sizes.append(len(shingles))
                    keys.append(shingles)
                    owners.append(np.full(len(shingles), len(names) - 1))
                    fresh = True
                    continue
                if not names:
                    continue
                if fresh:
                    all_keys, all_owners, count = np.concatenate(keys), np.concatenate(owners), np.array(sizes)
                    order = np.argsort(all_keys, kind="stable")
                    all_keys, all_owners, fresh = all_keys[order], all_owners[order], False
                first = np.searchsorted(all_keys, shingles, "left")
                hits = np.searchsorted(all_keys, shingles, "right") - first
                entry = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
                shared = np.bincount(all_owners[entry], minlength=len(names))
                union = count + len(shingles) - shared
                linked = np.flatnonzero(100 * shared >= percent * union).tolist()
                bits = sum(1 << i for i in linked)
                rows.append((region, part, name, bits, [names[i] for i in linked],
                             (1 - shared / union).tolist()))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    kinds = {"region": pa.int64(), "part": pa.int64(), "set": pa.binary(), "links": pa.int64(),
             "partners": pa.list_(pa.binary()), "away": pa.list_(pa.float64())}
    columns = ["region", "part", "place", "set", "shingles"]
    together = held.select(*columns).unionAll(others.withColumn("place", F.lit(None).cast("int")).select(*columns))
    return (together.repartition("region", "part").sortWithinPartitions("region", "part", F.asc_nulls_last("place"))
            .mapInArrow(streamed, "region long, part long, set binary, links long, partners array<binary>, away array<double>"))


def joined_pivots(reach: pd.Series) -> pd.DataFrame:
    """From the pivots that each pivot meets in some set: the first pivot that each hangs
    together with, and the bits of the largest such group."""
    firsts, mains = [], []
    for row in reach:
        masks = row.tolist()
        groups: list[int] = []
        for mask in filter(None, masks):
            apart = [g for g in groups if not g & mask]
            for g in groups:
                mask |= g if g & mask else 0
            groups = [*apart, mask]
        first = [next(((g & -g).bit_length() - 1 for g in groups if g >> i & 1), i) for i in range(PIVOTS)]
        main = max(groups, key=int.bit_count, default=0)
        firsts.append(first)
        mains.append(main)
    return pd.DataFrame({"pivot": firsts, "main": mains})


def linked_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(set, label) with one label for all sets of a region that are linked, directly or through others."""
    sizes = sets.groupBy("region").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts"))
    # Every task passes on at most as many set ids of a region as there are pivots; shingles follow later.
    chosen = stored(sets.select("region", "set", F.row_number().over(Window.partitionBy("region").orderBy("set")).alias("rank"))
                    .where(F.col("rank") <= PIVOTS).select("region", "set", (F.col("rank") - 1).alias("place")), "pivots")
    pivots = sets.join(chosen, ["region", "set"])
    near = stored(compare(
        pivots.join(sizes, "region").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))),
        sets.join(sizes, "region").withColumn("part", F.pmod(F.xxhash64("set"), "parts")), percent), "pivot-distances")

    has = lambda i: F.col("links").bitwiseAND(F.shiftleft(F.lit(1).cast("long"), i)) != 0
    met = near.groupBy("region").agg(F.array(*[F.bit_or(F.when(has(i), F.col("links")).otherwise(0)) for i in range(PIVOTS)]).alias("reach"))
    names = chosen.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("place", "set"))).alias("names"))
    groups = met.withColumn("found", F.pandas_udf(joined_pivots, "pivot array<int>, main long")("reach")).join(names, "region").select("region", "names", "found.*")
    labelled = stored(near.join(groups, "region").select(
        "region", "set", "away",
        F.when(F.col("links") == 0, F.col("set"))
        .otherwise(F.expr("names[pivot[bit_count((links & -links) - 1)]].set")).alias("label"),
        (F.col("links").bitwiseAND(F.col("main")) == 0).alias("outside"),
        F.array_position("away", F.array_min("away")).alias("cell")), "pivot-groups")

    # A region of more sets than pivots may hold links between sets that are no pivots.
    seen = chosen.select("region", "set")
    outside = labelled.where("outside").where(F.size("away") == PIVOTS).join(seen, ["region", "set"], "left_anti")
    cells = labelled.groupBy("region", "cell").agg(F.max(F.array_min("away")).alias("radius"))
    reached = (outside.select("region", "set", F.posexplode("away").alias("cell", "distance"))
               .withColumn("cell", (F.col("cell") + 1).cast("long")).join(cells, ["region", "cell"])
               .where(F.col("distance") <= F.col("radius") + (1 - percent / 100) + 1e-9))
    placed = (reached.withColumn("row", F.row_number().over(Window.partitionBy("region", "cell").orderBy("set")) - 1)
              .withColumn("part", F.col("cell") * (1 << 40) + F.floor(F.col("row") / PIVOTS)))
    blocks = placed.select("region", "cell", "part").distinct()
    links = compare(
        placed.select("region", "set", "part", (F.col("row") % PIVOTS).alias("place")).join(sets, ["region", "set"]),
        labelled.select("region", "cell", "set").join(blocks, ["region", "cell"]).join(sets, ["region", "set"]), percent)
    label = labelled.select("region", "set", "label")
    more = (links.select("region", "set", F.explode("partners").alias("partner")).join(label, ["region", "set"])
            .select("label", "partner").where("label <> partner").distinct())
    joined = connected_components(more)
    return (label.join(joined, label["label"] == joined["node"], "left")
            .select("set", F.coalesce("component", "label").alias("label")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, *, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: its id, ``n_shingles``, and ``component_id``, the smallest
    id that it is linked with directly or through others. A text without words, or null,
    has an empty set and is linked with nothing. Rows that share an id must share their
    text; a row without an id takes no part. Further columns are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("binary")
    def shingles(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingle_set(t, words).tobytes())

    with temporary_tables(docs.sparkSession) as result:
        with temporary_tables(docs.sparkSession) as kept:
            chunks = counted_chunks(texts, words)
            members = kept(chunks.where("parts is not null").select(F.explode(F.arrays_zip("ids", "sets", "sizes")).alias("m"))
                           .select(F.col("m.ids").alias("id"), F.col("m.sets").alias("set"), F.col("m.sizes").alias("size")), "members")
            # A node is a short form of a set's id. Sets that have the same one are compared in the same region.
            chosen = kept(members.groupBy("set").agg(F.min("id").alias("id")).join(sharing_documents(chunks, percent), "id")
                          .withColumn("node", F.conv(F.hex(F.substring("set", 1, 8)), 16, -10).cast("long")), "sharing-documents")
        with temporary_tables(docs.sparkSession) as kept:
            sharing = stored(split_by_keys(texts, chosen, "id")[0].join(chosen, "id")
                             .select("set", "node", shingles("text").alias("shingles")).dropDuplicates(["set"]), "sharing-sets")
            sets = kept(sharing.join(regions_of(sharing, percent), "node").select("region", "set", "shingles"), "region-sets")
        labels = linked_groups(sets, percent)
        named = members.join(labels, "set", "left").select(
            "id", "size", F.when(F.col("size") > 0, F.coalesce("label", "set")).alias("label"))
        smallest = named.where("label is not null").groupBy("label").agg(F.min("id").alias("component_id"))
        return result(named.join(smallest, "label", "left").select(
            F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")),
            "near-duplicate-groups")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=3, percent=90)
