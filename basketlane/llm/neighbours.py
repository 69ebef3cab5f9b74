"""Approximate nearest neighbours by inner product, over one robust-pruned graph per shard.

Vectors are dealt to shards of about ``SHARD_ROWS``. In a shard, a greedy search for each vector
proposes neighbours; pruning drops a candidate that lies much nearer to a chosen neighbour than to
the vector, which keeps edges in all directions, some of them long. A query walks every shard's
graph with a beam, and the shards' best are merged. One more coordinate, which makes all vectors of
a shard equally long, turns the largest inner product into the least distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.llm.frames import stored

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 8192
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
SPREAD = 1.2
BATCH = 256


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own row of others (n x k x d)."""
    apart = others - points[:, None, :]
    return np.einsum("nkd,nkd->nk", apart, apart)


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest points met on the way to each query (-1 for none) and their distances."""
    n = len(queries)
    row = np.arange(n)
    beam = np.full((n, width), -1)
    far = np.full((n, width), np.inf, np.float32)
    done = np.ones((n, width), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    beam[:, 0], far[:, 0], done[:, 0] = entry, distances(queries, points[[entry]][None].repeat(n, 0))[:, 0], False
    seen[:, [entry, -1]] = True
    while len(active := np.flatnonzero(~done.all(1))):
        at = np.argmax(~done[active], 1)
        done[active, at] = True
        near = edges[beam[active, at]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        d = np.where(new, distances(queries[active], points[near]), np.inf).astype(np.float32)
        all_far = np.concatenate([far[active], d], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :width]
        far[active] = np.take_along_axis(all_far, order, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], np.where(new, near, -1)], 1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], 1), order, 1) | ~np.isfinite(far[active])
    return beam[row], far


def pruned(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, spread: float) -> np.ndarray:
    """For each point in ``of``, up to ``DEGREE`` diverse neighbours among its candidates (-1 for none)."""
    own = distances(points[of], points[candidates])
    own[(candidates < 0) | (candidates == of[:, None])] = np.inf
    x = points[candidates]
    norm = np.einsum("nkd,nkd->nk", x, x)
    between = norm[:, :, None] + norm[:, None, :] - 2 * x @ x.transpose(0, 2, 1)
    chosen = np.full((len(of), DEGREE), -1)
    row = np.arange(len(of))
    for k in range(DEGREE):
        nearest = own.argmin(1)
        ok = np.isfinite(own[row, nearest])
        if not ok.any():
            break
        chosen[ok, k] = candidates[row, nearest][ok]
        own[spread**2 * between[row, nearest] <= own] = np.inf
        own[row, nearest] = np.inf
    return chosen


def build_graph(points: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """Edges (points x ``DEGREE``, -1 for none) and the entry, the point nearest to the mean."""
    n = len(points)
    rng = np.random.default_rng(seed)
    edges = rng.integers(0, n, (n, DEGREE))
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    for spread in (1.0, SPREAD):
        order = rng.permutation(n)
        for of in np.split(order, range(BATCH, n, BATCH)):
            met, _ = beam_search(points, edges, entry, points[of], BUILD_BEAM)
            edges[of] = pruned(points, of, np.concatenate([met, edges[of]], 1), spread)
            source, target = np.repeat(of, DEGREE), edges[of].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            back, first, size = np.unique(target, return_index=True, return_counts=True)
            for part in np.array_split(np.arange(len(back)), max(1, len(back) // BATCH)):
                incoming = np.full((len(part), size[part].max(initial=0)), -1)
                for i, p in enumerate(part):
                    incoming[i, : size[p]] = source[first[p] : first[p] + size[p]]
                edges[back[part]] = pruned(points, back[part], np.concatenate([edges[back[part]], incoming], 1), spread)
    return edges, entry


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: its vectors' copies, the vectors, the graph and its entry."""
    x = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    length = (x**2).sum(1)
    edges, entry = build_graph(np.column_stack([x, np.sqrt(np.maximum(length.max() - length, 0))]))
    return pd.DataFrame(
        {
            "shard": rows["shard"].iloc[:1],
            "size": len(x),
            "entry": entry,
            "copies": [np.concatenate(rows["copies"].to_list()).astype(np.int64).tobytes()],
            "n_copies": [rows["copies"].map(len).to_numpy(np.int32).tobytes()],
            "vectors": [x.tobytes()],
            "edges": [edges.astype(np.int32).tobytes()],
        }
    )


def _search_shard(k: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        if index.empty or queries.empty:
            return out
        shard = index.iloc[0]
        x = np.frombuffer(shard["vectors"], np.float32).reshape(shard["size"], -1)
        edges = np.frombuffer(shard["edges"], np.int32).reshape(len(x), -1)
        ids = np.split(np.frombuffer(shard["copies"], np.int64), np.cumsum(np.frombuffer(shard["n_copies"], np.int32))[:-1])
        length = (x**2).sum(1)
        points = np.column_stack([x, np.sqrt(np.maximum(length.max() - length, 0))])
        q = np.stack(queries["vector"].to_numpy())
        parts = [out]
        for a in range(0, len(q), BATCH):
            wide = np.column_stack([q[a : a + BATCH], np.zeros(len(q[a : a + BATCH]))]).astype(np.float32)
            near, _ = beam_search(points, edges, int(shard["entry"]), wide, max(SEARCH_BEAM, 2 * k))
            for query_id, exact, met in zip(queries["query_id"][a : a + BATCH], q[a : a + BATCH].astype(float), near, strict=True):
                met = met[met >= 0]
                score = x[met].astype(float) @ exact
                best = np.flatnonzero(score >= np.sort(score)[-k - 1 :][:1])  # with all that tie for the last place
                found = np.concatenate([ids[m] for m in met[best]])
                scores = np.repeat(score[best], [len(ids[m]) for m in met[best]])
                other = found != query_id
                order = np.lexsort((found[other], -scores[other]))[:k]
                parts.append(pd.DataFrame({"query_id": query_id, "vec_id": found[other][order], "score": scores[other][order]}))
        return pd.concat(parts)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``queries`` has the same columns as ``vectors``; a query isn't its own neighbour. ``score`` is the
    inner product in double precision; ties go to the smaller id. Vectors that are null, all zeros, or
    hold a null or a non-finite number take no part, nor do those of another length than most. Equal
    vectors are one point of the graph, which keeps the k + 1 smallest of their ids: no more can be
    among the k nearest.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists(v, lambda x: x != 0)
        return df.where(v.isNotNull() & F.col(id_col).isNotNull() & ~F.coalesce(bad, F.lit(True))).select(
            F.col(id_col).cast("long").alias("id"), v.cast("array<float>").alias("vector")
        )

    rows = usable(vectors)
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows = rows.where(F.size("vector") == length)
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = stored(
        rows.withColumn("n", smallest).where(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("copies"))
    )
    shards = max(1, round(points.count() / SHARD_ROWS))
    shard = F.pmod(F.xxhash64(F.element_at("copies", 1)), F.lit(shards)).cast("int")
    # shards are few bytes but much work, so their number of tasks is set and not left to their size
    index = points.withColumn("shard", shard).repartition(4 * shards, "shard").groupBy("shard").applyInPandas(
        _index_shard, "shard int, size int, entry int, copies binary, n_copies binary, vectors binary, edges binary"
    )
    asked = usable(queries).where(F.size("vector") == length)
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = asked.select(F.col("id").alias("query_id"), "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), all_shards)
    found = (
        stored(index)
        .select("*", all_blocks)
        .repartition(4 * shards * blocks, "shard", "block")
        .groupBy("shard", "block")
        .cogroup(asked.repartition(4 * shards * blocks, "shard", "block").groupBy("shard", "block"))
        .applyInPandas(_search_shard(k), "query_id long, vec_id long, score double")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
