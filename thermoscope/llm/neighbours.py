"""Approximate nearest neighbours over sharded small-world graphs.

Vectors are dealt to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, stored as flat arrays in one row of the index. A
search walks every shard's graph and merges the shards' nearest vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

DEGREE = 16
_INDEX = "dim int, shard int, vectors binary, ids binary, first_id binary, levels binary, links binary"
_FOUND = "query_id long, vec_id long, score double"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def _spread_out(nearest: np.ndarray, distance: np.ndarray, vectors: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` of each row's candidates (nearest first), leaving out
    those that lie closer to one already chosen than to the row itself."""
    rows, n = nearest.shape
    points = vectors[nearest]
    norms = (points * points).sum(2)
    apart = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    chosen = np.zeros((rows, n), dtype=bool)
    usable = np.isfinite(distance)
    for c in range(n):
        crowded = (chosen & (apart[:, :, c] < distance[:, c, None])).any(axis=1)
        chosen[:, c] = usable[:, c] & ~crowded & (chosen.sum(axis=1) < degree)
    return np.where(chosen, nearest, -1)


def _layer(vectors: np.ndarray, members: np.ndarray, degree: int) -> np.ndarray:
    """Flat neighbour array of one layer: ``2 * degree`` slots for each member, -1
    where empty. Candidates are the nearest members overall and the nearest
    among ever smaller leading parts, which gives the long links that connect
    clusters."""
    n = len(members)
    own = vectors[members]
    slots = np.full((n, 2 * degree), -1, dtype=np.int32)
    if n < 2:
        return slots
    sources, targets, lengths = [], [], []
    for start in range(0, n, 512):
        block = np.arange(start, min(start + 512, n))
        distance = _distances(own[block], own)
        distance[np.arange(len(block)), block] = np.inf
        candidates, part, take = [], n, 2 * degree
        while part > 1:
            take_now = min(take, part)
            candidates.append(np.argpartition(distance[:, :part], take_now - 1, axis=1)[:, :take_now])
            part, take = part // 8, 4
        near = np.sort(np.concatenate(candidates, axis=1), axis=1)
        far = np.take_along_axis(distance, near, axis=1)
        far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf  # listed twice
        order = np.argsort(far, axis=1, kind="stable")
        near, far = np.take_along_axis(near, order, axis=1), np.take_along_axis(far, order, axis=1)
        kept = _spread_out(near, far, own, degree)
        row, column = np.nonzero(kept >= 0)
        sources.append(block[row])
        targets.append(kept[row, column])
        lengths.append(far[row, column])
    a, b, d = np.concatenate(sources), np.concatenate(targets), np.concatenate(lengths)
    # Links run both ways. A node's own come first, then the shortest that lead to it.
    a, b, d, back = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([d, d]), np.repeat([0, 1], len(a))
    order = np.lexsort((d, back, a))
    a, b = a[order], b[order]
    _, first = np.unique(a * np.int64(n) + b, return_index=True)
    first.sort()
    a, b = a[first], b[first]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < 2 * degree
    slots[a[fits], place[fits]] = members[b[fits]]
    return slots


def build_graph(vectors: np.ndarray, degree: int = DEGREE, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Layers of a small-world graph over distinct vectors, the top one first.
    Gives the sizes of the layers and their flat arrays one after the other: each
    layer's members, then their neighbours. Each layer holds about one in
    ``degree`` of the nodes below it, and the top one at most ``2 * degree``."""
    order = np.random.default_rng(seed).permutation(len(vectors)).astype(np.int32)
    sizes, flat, n = [], [], len(vectors)
    while True:
        members = order[:n]
        sizes.append(n)
        flat.append(np.concatenate([members, _layer(vectors, members, degree).ravel()]))
        if n <= 2 * degree:
            break
        n = max(n // degree, 1)
    return np.array(sizes[::-1], dtype=np.int32), np.concatenate(flat[::-1])


def search_graph(vectors: np.ndarray, sizes: np.ndarray, flat: np.ndarray, queries: np.ndarray,
                 beam: int, degree: int = DEGREE) -> np.ndarray:
    """Up to ``beam`` near nodes for each query, -1 where there are fewer. All
    queries walk at the same time. On each layer a query keeps the ``beam`` nearest
    nodes seen and visits the nearest unvisited one, until none is left."""
    width, q, at = 2 * degree, len(queries), 0
    found = np.full((q, beam), -1, dtype=np.int32)
    for size in sizes.tolist():
        members = flat[at:at + size]
        links = np.full((len(vectors), width), -1, dtype=np.int32)
        links[members] = flat[at + size:at + size * (1 + width)].reshape(size, width)
        at += size * (1 + width)
        if found[0, 0] < 0:
            found[:, 0] = members[0]
        seen = np.zeros((q, len(vectors) + 1), dtype=bool)  # the last column stands for -1
        np.put_along_axis(seen, found, True, axis=1)
        seen[:, -1] = True
        reach = np.where(found >= 0, ((vectors[found] - queries[:, None]) ** 2).sum(2), np.inf)
        visited = found < 0
        active = np.arange(q)
        while len(active):
            waiting = np.where(visited[active], np.inf, reach[active])
            best = waiting.argmin(axis=1)
            going = np.isfinite(waiting[np.arange(len(active)), best])
            active, best = active[going], best[going]
            if not len(active):
                break
            visited[active, best] = True
            near = links[found[active, best]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            distance = np.where(fresh, ((vectors[near] - queries[active, None]) ** 2).sum(2), np.inf)
            nodes = np.concatenate([found[active], near], axis=1)
            distances = np.concatenate([reach[active], distance], axis=1)
            done = np.concatenate([visited[active], ~fresh], axis=1)
            keep = np.argpartition(distances, beam - 1, axis=1)[:, :beam]
            found[active] = np.take_along_axis(nodes, keep, axis=1)
            reach[active] = np.take_along_axis(distances, keep, axis=1)
            visited[active] = np.take_along_axis(done, keep, axis=1)
        found = np.where(np.isfinite(reach), found, -1)
        order = np.argsort(reach, axis=1)
        found = np.take_along_axis(found, order, axis=1)
    return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, dim`` of the vectors that can be compared: not null, not
    zero, and without null or non-finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .withColumn("dim", F.size("embedding")))


def build_index(usable: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """The graph index of ``usable_vectors``, one row per shard. Vectors of one
    length share shards of about ``shard_rows``, dealt by a hash of the id. Equal
    vectors in a shard are one node with several ids."""
    sizes = usable.groupBy("dim").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        rows = np.stack(group["embedding"].to_numpy()).astype("<f8")
        vectors, node = np.unique(rows, axis=0, return_inverse=True)
        by_node = np.argsort(node.ravel(), kind="stable")
        first = np.searchsorted(node.ravel()[by_node], np.arange(len(vectors) + 1)).astype("<i4")
        levels, links = build_graph(vectors.astype(np.float32))
        return pd.DataFrame([{
            "dim": group["dim"].iloc[0], "shard": group["shard"].iloc[0], "vectors": vectors.tobytes(),
            "ids": group["vec_id"].to_numpy("<i8")[by_node].tobytes(), "first_id": first.tobytes(),
            "levels": levels.astype("<i4").tobytes(), "links": links.astype("<i4").tobytes()}])

    dealt = usable.join(F.broadcast(sizes), "dim").withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
    return dealt.select("dim", "shard", "vec_id", "embedding").groupBy("dim", "shard").applyInPandas(build, _INDEX)


def _search_shard(row: pd.Series, k: int, beam: int) -> pd.DataFrame:
    dim = int(row["dim"])
    vectors = np.frombuffer(row["vectors"], "<f8").reshape(-1, dim)
    ids, first = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["first_id"], "<i4")
    query_ids = np.array([q["vec_id"] for q in row["queries"]], dtype=np.int64)
    queries = np.array([q["embedding"] for q in row["queries"]], dtype=np.float64)
    found = search_graph(vectors.astype(np.float32), np.frombuffer(row["levels"], "<i4"),
                         np.frombuffer(row["links"], "<i4"), queries.astype(np.float32), max(beam, k + 1))
    query, column = np.nonzero(found >= 0)
    node = found[query, column]
    # A node's smallest ids are the only ones that can be among the k nearest.
    counts = np.minimum(first[node + 1] - first[node], k + 1)
    score = np.repeat(np.sqrt(((vectors[node] - queries[query]) ** 2).sum(1)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hits = pd.DataFrame({"query_id": np.repeat(query_ids[query], counts),
                         "vec_id": ids[np.repeat(first[node], counts) + place], "score": score})
    hits = hits[hits["query_id"] != hits["vec_id"]].sort_values(["query_id", "score", "vec_id"])
    return hits.groupby("query_id").head(k)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, shard_rows: int = 4096,
                       beam: int = 96, query_block: int = 1024) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; rows that meet the SQL condition
    ``is_query`` are searched for among all others of the same length. Gives
    ``query_id, rank`` (from 1)``, vec_id, score``; equal distances go by ``vec_id``, and a
    query with fewer than ``k`` candidates gets them all. Vectors that can't be compared (see
    ``usable_vectors``) take no part. ``beam`` trades time for recall.
    """
    usable = usable_vectors(vectors)
    index = stage(build_index(usable, shard_rows))
    asked = stage(usable.where(is_query))
    blocks = F.lit(max(1, -(-asked.count() // query_block)))
    packed = (asked.groupBy("dim", F.pmod(F.xxhash64("vec_id"), blocks).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    shards = index.groupBy("dim").agg(F.max("shard").alias("last"))
    work = (packed.join(F.broadcast(shards), "dim").withColumn("shard", F.explode(F.sequence(F.lit(0), "last")))
            .join(index, ["dim", "shard"]).drop("last"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield _search_shard(row, k, beam)

    hits = work.repartition("dim", "shard", "block").mapInPandas(search, _FOUND)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector (by id)."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")
