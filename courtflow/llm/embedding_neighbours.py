"""Near-duplicate vectors through a robust-pruned flat neighbour graph.

Vectors with the same label are assigned to several of their nearest cluster
centres each, so the shards overlap.  Every shard builds a graph of diverse close
neighbours (robust pruning), and the adjacency lists of a vector from all its
shards are united.  A vector is then searched in its nearest shard, extended by
the neighbours its members have elsewhere: a greedy walk from the medoid finds
its surroundings, and the range around it grows until no new vector is similar
enough.  Similarity is verified in double precision.

An audit compares a bounded sample of vectors with all others; while the recall is
too low, the shards overlap more and the graph is built again.  If that does not
help, all vectors of a label are compared in blocks.

Equal vectors are one node with a weight, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.components import connected_components
from courtflow.llm.storage import stored
from courtflow.sources.tables import table_path

SHARD = 1500                   # vectors a shard should hold without the overlap
CENTRES = 4096                 # most centres over all labels; bounds what every task receives
OVERLAP = 3                    # shards of a vector
DEGREE, CANDIDATES, SPREAD = 16, 48, 1.2
BEAM, STEPS, MARGIN = 24, 48, 0.02
AUDITED, RECALL = 400, 0.95
BLOCK = 2000                   # vectors of a block where all are compared


def _unit(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = values.reshape(len(vectors), len(values) // max(len(vectors), 1))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def prune(near: np.ndarray, vectors: np.ndarray, node: int) -> list[int]:
    """Robust pruning of ``near`` (nearest first): a neighbour is dropped when a
    kept one is clearly closer to it than the node is."""
    kept: list[int] = []
    to_node = 1 - vectors[near] @ vectors[node]
    between = 1 - vectors[near] @ vectors[near].T
    open_ = np.ones(len(near), bool)
    for i in range(len(near)):
        if open_[i]:
            kept.append(int(near[i]))
            if len(kept) == DEGREE:
                break
            open_ &= SPREAD * between[i] > to_node
    return kept


def build_graph(vectors: np.ndarray) -> list[list[int]]:
    """Pruned neighbour lists of one shard, made mutual so that every node is reachable.

    A vector that very many others name as their neighbour links back to the nearest
    of them only; each further one is linked from one that is nearer, so that lists
    stay short and nothing gets lost.
    """
    lists: list[list[int]] = [[] for _ in vectors]
    n = min(CANDIDATES, len(vectors) - 1)
    if n < 1:
        return lists
    for start in range(0, len(vectors), 512):
        close = vectors[start:start + 512] @ vectors.T
        close[np.arange(len(close)), np.arange(start, start + len(close))] = -np.inf
        near = np.argpartition(-close, n - 1, axis=1)[:, :n]
        order = np.argsort(-np.take_along_axis(close, near, axis=1), axis=1)
        for i, row in enumerate(np.take_along_axis(near, order, axis=1)):
            lists[start + i] = prune(row, vectors, start + i)
    mutual = [set(row) for row in lists]
    named_by: list[list[int]] = [[] for _ in vectors]
    for i, row in enumerate(lists):
        for j in row:
            named_by[j].append(i)
    for j, back in enumerate(named_by):
        if len(back) > 2 * DEGREE:
            back = np.array(back)[np.argsort(-vectors[back] @ vectors[j], kind="stable")].tolist()
        mutual[j].update(back[:2 * DEGREE])
        for place, i in enumerate(back[2 * DEGREE:]):
            mutual[back[place // 2]].add(i)
    return [sorted(row) for row in mutual]


def _padded(lists: list[list[int]], n: int) -> np.ndarray:
    """Neighbour lists as a table; ``n`` stands for no neighbour."""
    table = np.full((n + 1, max([1, *map(len, lists)])), n)
    for i, row in enumerate(lists):
        table[i, :len(row)] = row
    return table


def range_search(nodes: np.ndarray, vectors: np.ndarray, table: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``nodes``, vector number) of the vectors found within the range of each node."""
    queries = vectors[nodes]
    n, rows = len(vectors), np.arange(len(queries))
    padded = np.vstack([vectors, np.zeros(vectors.shape[1])])
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, [medoid, n]] = True
    beam = np.full((len(queries), BEAM), n)
    score = np.full((len(queries), BEAM), -np.inf)
    beam[:, 0], score[:, 0] = medoid, queries @ vectors[medoid]
    walked = np.zeros((len(queries), BEAM), bool)
    for _ in range(STEPS):
        at = np.argmax(np.where(walked, -np.inf, score), axis=1)
        if np.isneginf(np.where(walked, -np.inf, score)[rows, at]).all():
            break
        walked[rows, at] = True
        fresh = table[beam[rows, at]]
        value = np.where(seen[rows[:, None], fresh], -np.inf, np.einsum("qd,qrd->qr", queries, padded[fresh]))
        seen[rows[:, None], fresh] = True
        beam, score = np.hstack([beam, fresh]), np.hstack([score, value])
        walked = np.hstack([walked, np.isneginf(value)])
        best = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
        beam, score, walked = (np.take_along_axis(x, best, axis=1) for x in (beam, score, walked))
    # The range grows through vectors just outside it too, so that it is not cut in two.
    q, slot = np.nonzero(score >= cosine - MARGIN)
    inside = score[q, slot] >= cosine
    found = [(q[inside], beam[q, slot][inside])]
    reached = np.zeros_like(seen)
    reached[:, n] = True
    reached[q, beam[q, slot]] = True
    # It also grows from the node itself, in case the walk has ended elsewhere.
    apart = np.flatnonzero(~reached[rows, nodes])
    reached[apart, nodes[apart]] = True
    front = np.append(q, apart), np.append(beam[q, slot], nodes[apart])
    while len(front[0]):
        q, node = np.repeat(front[0], table.shape[1]), table[front[1]].ravel()
        new = np.unique((q * (n + 1) + node)[~reached[q, node]])
        q, node = np.divmod(new, n + 1)
        reached[q, node] = True
        close = np.einsum("nd,nd->n", queries[q], padded[node])
        front = q[close >= cosine - MARGIN], node[close >= cosine - MARGIN]
        found.append((q[close >= cosine], node[close >= cosine]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _centres(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Cluster centres per label: a few k-means steps over a bounded sample."""
    sizes = {r["label"]: r["n"] for r in nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = max(sum(sizes.values()), 1)
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) / 1e6
    sample = nodes.where(draw < min(1.0, 8 * CENTRES / total)).select("label", "embedding").toArrow()
    labels = sample["label"].to_numpy()
    out = {}
    for label, size in sizes.items():
        own = sample["embedding"].combine_chunks().filter(pa.array(labels == label))
        if not len(own):
            continue
        points = _unit(own)
        count = max(1, min(-(-size // SHARD), CENTRES * size // total, len(points)))
        centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
        for _ in range(5):
            nearest = np.argmax(points @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            norm = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(norm > 0, sums / np.maximum(norm, 1e-12), centres)
        out[label] = centres
    return out


def _shards(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """Each node once per shard; the first shard is its home."""
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for label in np.unique(labels):
                part = batch.filter(pa.array(labels == label))
                known = shared.value.get(label, np.zeros((1, 1)))
                close = _unit(part.column("embedding")) @ known.T if known.shape[1] > 1 else np.zeros((len(part), 1))
                order = np.argsort(-close, axis=1)[:, :overlap]
                for rank in range(order.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(order[:, rank].astype(np.int32)), pa.array([rank == 0] * len(part))],
                        ["label", "node", "weight", "embedding", "shard", "home"])

    return nodes.select("label", "node", "weight", "embedding").mapInArrow(
        run, "label int, node long, weight long, embedding array<double>, shard int, home boolean")


def _adjacency(shard: pa.Table) -> pa.Table:
    ids = shard["node"].to_numpy()
    lists = build_graph(_unit(shard["embedding"].combine_chunks()))
    return pa.table({"label": shard["label"], "node": shard["node"],
                     "near": pa.array([ids[row].tolist() for row in lists], pa.list_(pa.int64()))})


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of n nodes over the links (a, b)."""
    root = np.arange(n)
    while True:
        after = root.copy()
        np.minimum.at(after, a, root[b])
        np.minimum.at(after, b, root[a])
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _search(cosine: float):
    """Per node of a region: its linked vectors if the region is its home, and the
    smallest node it is connected to inside the region."""
    def run(region: pa.Table) -> pa.Table:
        ids, first = np.unique(region["node"].to_numpy(), return_index=True)
        home = np.isin(ids, region["node"].to_numpy()[region["home"].to_numpy()])
        region = region.take(pa.array(first))
        vectors, weight = _unit(region["embedding"].combine_chunks()), region["weight"].to_numpy()
        place = {int(node): i for i, node in enumerate(ids)}
        table = _padded([[place[j] for j in row if j in place] for row in region["near"].to_pylist()], len(ids))
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        own = np.flatnonzero(home)
        for start in range(0, len(own), 256):
            queries = own[start:start + 256]
            q, node = range_search(queries, vectors, table, cosine)
            q = queries[q]
            q, node = q[q != node], node[q != node]
            links += np.bincount(q, weight[node], len(ids)).astype(np.int64)
            joined = local_roots(len(ids), np.append(q, np.arange(len(ids))), np.append(node, root))
            root = joined
        return pa.table({"node": ids, "links": pa.array(links, mask=~home), "root": ids[root]})
    return run


def _audit(nodes: DataFrame, found: DataFrame, cosine: float) -> float:
    """The share of its links that the search found for a node, on average over a
    bounded sample of nodes with links, so that a large group outweighs no other."""
    share = min(1.0, 1.5 * AUDITED / max(nodes.count(), 1))
    sample = (nodes.where(F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(1_000_000)) / 1e6 < share)
              .limit(4 * AUDITED).join(found, "node").select("label", "node", "links", "embedding").toArrow())
    if not len(sample):
        return 1.0
    shared = nodes.sparkSession.sparkContext.broadcast(
        (sample["label"].to_numpy(), sample["node"].to_numpy(), _unit(sample["embedding"].combine_chunks())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, ids, queries = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                near = queries @ _unit(part.column("embedding")).T >= cosine
                near &= labels[:, None] == part.column("label").to_numpy()
                near &= ids[:, None] != part.column("node").to_numpy()
                total += near @ part.column("weight").to_numpy()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "n"])

    every = (nodes.select("label", "node", "weight", "embedding").mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    if not len(every):
        return 1.0
    return float(np.mean(sample["links"].to_numpy()[every["place"].to_numpy()] / every["n"].to_numpy()))


def _compare_all(nodes: DataFrame, cosine: float) -> DataFrame:
    """What the search returns (``node``, ``links``, ``root``), from all pairs of a
    label; a node has one row per block that it was compared with."""
    def run(pair: pa.Table) -> pa.Table:
        own, low, high = (pair[c].to_numpy() for c in ("own", "low", "high"))
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        vectors, weight = _unit(pair["embedding"].combine_chunks()), pair["weight"].to_numpy()
        near = vectors[first] @ vectors[second].T >= cosine
        links = np.zeros(len(own), np.int64)
        if low[0] == high[0]:
            np.fill_diagonal(near, False)
        else:
            links[second] = weight[first] @ near
        links[first] = near @ weight[second]
        a, b = np.nonzero(near)
        return pa.table({"node": pair["node"], "links": links,
                         "root": pair["node"].to_numpy()[local_roots(len(own), first[a], second[b])]})

    blocks = nodes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = (nodes.join(blocks, "label").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (placed.select("label", "node", "weight", "embedding", "own", F.least("own", "other").alias("low"),
                          F.greatest("own", "other").alias("high"))
            .groupBy("label", "low", "high").applyInArrow(run, "node long, links long, root long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.98, overlap: int = OVERLAP) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``):
    ``n_links`` (other vectors of the same label at ``cosine`` or more),
    ``component_id`` (smallest ``vec_id`` reachable over links) and ``kept``
    (whether it is that one).

    Vectors without a label, and vectors that are null, zero or hold a null or
    non-finite component, link with nothing.  All vectors of a label must have
    the same length.
    """
    kind = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.exists(kind, lambda x: x != 0)
              & F.forall(kind, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), kind.alias("embedding"))
    usable_rows = rows.where(F.coalesce(usable, F.lit(False)))
    # Equal vectors become one node, named after the smallest id among them.
    nodes = (usable_rows.groupBy("label", "embedding")
             .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")).transform(stored))
    centres = _centres(nodes)
    while True:
        placed = _shards(nodes, centres, overlap).transform(stored)
        near = (placed.groupBy("label", "shard").applyInArrow(_adjacency, "label int, node long, near array<long>")
                .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")).transform(stored))
        # A region is a shard and the neighbours that its members have in other shards.
        steps = (placed.where("home").join(near, "node").select("label", "shard", F.explode("near").alias("node")).distinct()
                 .join(nodes.drop("label"), "node").withColumn("home", F.lit(False)))
        region = placed.unionByName(steps).join(near, "node")
        found = (region.groupBy("label", "shard").applyInArrow(_search(cosine), "node long, links long, root long")
                 .transform(stored))
        links = found.where(F.col("links").isNotNull()).select("node", "links")
        if _audit(nodes, links, cosine) >= RECALL:
            break
        if overlap >= 4 * OVERLAP:
            found = _compare_all(nodes, cosine).transform(stored)
            links = found.groupBy("node").agg(F.sum("links").alias("links"))
            break
        overlap *= 2
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (nodes.join(links, "node").join(components.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
             .select("label", "embedding", (F.col("links") + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = usable_rows.join(nodes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.98."""
    return near_vectors(spark.read.parquet(table_path(folder, "embeddings")), cosine=0.98)
